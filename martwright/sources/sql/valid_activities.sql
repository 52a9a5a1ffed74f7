SELECT id AS activity_id, record.text_2 AS customer_id, record.text_3 AS activity_type,
       record.as_time AS activity_time, inserted_at AS load_timestamp
FROM valid_records WHERE feed = 'user_activity'
