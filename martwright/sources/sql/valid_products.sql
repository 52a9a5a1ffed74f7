SELECT id AS product_id, record.text_2 AS product_name, record.text_3 AS category,
       record.as_money AS price, inserted_at AS load_timestamp
FROM valid_records WHERE feed = 'products'
