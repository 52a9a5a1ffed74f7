WITH inputs AS (
    SELECT loaded_at, 'validate_' || feed AS task FROM feed_rows
    UNION ALL
    SELECT loaded_at, unnest(CASE feed
        WHEN 'customers' THEN ['dim_customers'] WHEN 'products' THEN ['dim_products']
        WHEN 'orders' THEN ['dim_date', 'fact_sales'] WHEN 'order_items' THEN ['fact_sales']
        ELSE ['dim_user_activity'] END)
    FROM state_changes
), all_tasks AS (
    SELECT loaded_at, unnest([
        'validate_customers', 'validate_products', 'validate_orders', 'validate_order_items',
        'validate_user_activity', 'dim_customers', 'dim_products', 'dim_date', 'dim_user_activity',
        'fact_sales'
    ]) AS task
    FROM batches
)
SELECT loaded_at, task, count(i.task) AS input_count, count(i.task) > 0 AS has_work
FROM all_tasks LEFT JOIN inputs i USING (loaded_at, task)
GROUP BY ALL
