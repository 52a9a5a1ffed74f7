-- The rows of all five change logs, with numbered fields.
SELECT 'customers' AS feed, change_seq, customer_id AS field_1, name AS field_2, city AS field_3,
       signup_date AS field_4, change_action, is_update, loaded_at
FROM customers_raw
UNION ALL
SELECT 'products', change_seq, product_id, product_name, category, price,
       change_action, is_update, loaded_at
FROM products_raw
UNION ALL
SELECT 'orders', change_seq, order_id, customer_id, order_date, total_amount,
       change_action, is_update, loaded_at
FROM orders_raw
UNION ALL
SELECT 'order_items', change_seq, order_item_id, order_id, product_id, quantity,
       change_action, is_update, loaded_at
FROM order_items_raw
UNION ALL
SELECT 'user_activity', change_seq, activity_id, customer_id, activity_type, activity_time,
       change_action, is_update, loaded_at
FROM user_activity_raw
