WITH mentions AS (
    SELECT 'order_customer' AS relation, 'customers' AS feed, customer_id AS id FROM valid_orders
    UNION ALL SELECT 'line_order', 'orders', order_id FROM valid_lines
    UNION ALL SELECT 'line_product', 'products', product_id FROM valid_lines
    UNION ALL SELECT 'activity_customer', 'customers', customer_id FROM valid_activities
), sent AS (
    SELECT feed, id, if(bool_or(record_status = 'VALID'), 'DELETED', 'REJECTED') AS fate
    FROM logged_rows GROUP BY feed, id
)
SELECT relation, id AS missing_id, count(*) AS referring_rows, coalesce(fate, 'NEVER_SENT') AS cause
FROM mentions ANTI JOIN valid_records USING (feed, id) LEFT JOIN sent USING (feed, id)
GROUP BY ALL
