SELECT id AS order_item_id, record.text_2 AS order_id, record.text_3 AS product_id,
       record.as_count AS quantity, inserted_at AS load_timestamp
FROM valid_records WHERE feed = 'order_items'
