WITH both_states AS (
    SELECT *, 'DELETE' AS change_action, loaded_at AS updated_at
    FROM fact_writes
    WHERE loaded_at < TIMESTAMP '2023-11-01'
      AND coalesce(removed_at, 'infinity') >= TIMESTAMP '2023-11-01'
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_item_id)
    UNION ALL BY NAME
    SELECT *, 'INSERT' AS change_action FROM sales_fact
)
SELECT order_id, order_item_id, change_action, count(*) OVER same_row = 2 AS is_update,
       concat_ws('-', 'ORD', order_id, order_item_id) AS fact_order_key,
       order_date, quantity, total_amount, gross_amount, updated_at
FROM both_states
WINDOW same_row AS (PARTITION BY order_id, order_item_id)
QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id, updated_at) = 1
