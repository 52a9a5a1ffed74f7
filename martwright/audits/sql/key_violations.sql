WITH primary_values AS (
    SELECT 'dim_customers' AS table_name, 'customer_key' AS column_name,
           effective_from || customer_id AS identity
    FROM customer_dimension
    UNION ALL SELECT 'dim_products', 'product_key', created_at || product_id FROM product_dimension
    UNION ALL SELECT 'dim_date', 'date_key', full_date::VARCHAR FROM date_dimension
    UNION ALL SELECT 'dim_user_activity', 'activity_key', activity_id FROM activity_dimension
    UNION ALL SELECT 'fact_sales', 'fact_order_key', fact_order_key FROM sales_fact
), foreign_values AS (
    SELECT 'fact_sales' AS table_name,
           unnest(['customer_key', 'product_key', 'order_date']) AS column_name,
           unnest(['dim_customers', 'dim_products', 'dim_date']) AS target,
           unnest([customer_from || customer_id, product_from || product_id, order_date::VARCHAR])
               AS identity
    FROM sales_fact
    UNION ALL
    SELECT 'dim_user_activity', 'customer_key', 'dim_customers', customer_from || customer_id
    FROM activity_dimension
), judged AS (
    SELECT *, 'PRIMARY' AS key_kind, count(*) OVER (PARTITION BY table_name, identity) > 1 AS is_bad
    FROM primary_values
    UNION ALL BY NAME
    SELECT f.*, 'FOREIGN' AS key_kind, p.identity IS NULL AS is_bad
    FROM foreign_values f
    LEFT JOIN primary_values p ON p.table_name = f.target AND p.identity = f.identity
)
SELECT table_name, column_name, key_kind, count(*) AS row_count,
       count(*) - count(identity) AS null_rows, count(identity) FILTER (is_bad) AS violating_rows
FROM judged GROUP BY ALL
