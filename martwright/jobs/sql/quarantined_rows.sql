SELECT feed, field_1, field_2, field_3,
       CASE WHEN feed = 'customers' THEN as_date::VARCHAR ELSE field_4 END AS field_4,
       loaded_at AS load_timestamp, record_status AS error_message
FROM logged_rows WHERE record_status <> 'VALID'
