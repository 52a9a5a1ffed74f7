SELECT id AS order_id, record.text_2 AS customer_id, record.as_date AS order_date,
       record.as_money AS total_amount, file_name, load_timestamp
FROM landed_records WHERE feed = 'orders'
