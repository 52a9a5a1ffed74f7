-- The incrementally loaded fact, without its surrogate keys.
SELECT concat_ws('-', 'ORD', order_id, order_item_id) AS fact_order_key, order_id, order_item_id,
       'ORDER' AS record_type, customer_id, customer_from, product_id, product_from, order_date,
       quantity, total_amount, gross_amount,
       min(loaded_at) OVER line AS created_at, loaded_at AS updated_at
FROM fact_writes
WHERE removed_at IS NULL
WINDOW line AS (PARTITION BY order_item_id)
QUALIFY loaded_at = max(loaded_at) OVER line
