SELECT id AS customer_id, record.text_2 AS name, record.text_3 AS city,
       record.as_date AS signup_date, inserted_at AS load_timestamp
FROM valid_records WHERE feed = 'customers'
