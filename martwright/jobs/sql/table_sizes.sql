WITH feeds(name) AS (
    VALUES ('customers'), ('products'), ('orders'), ('order_items'), ('user_activity')
)
SELECT 'validated' AS layer, name || '_valid' AS table_name,
       (SELECT count(*) FROM valid_records WHERE feed = name) AS row_count
FROM feeds
UNION ALL
SELECT 'invalid', name || '_invalid', (SELECT count(*) FROM quarantined_rows WHERE feed = name)
FROM feeds
UNION ALL SELECT 'curated', 'dim_customers', count(*) FROM customer_dimension
UNION ALL SELECT 'curated', 'dim_products', count(*) FROM product_dimension
UNION ALL SELECT 'curated', 'dim_date', count(*) FROM date_dimension
UNION ALL SELECT 'curated', 'dim_user_activity', count(*) FROM activity_dimension
UNION ALL SELECT 'curated', 'fact_sales', count(*) FROM sales_fact
UNION ALL SELECT 'analytics', 'sales_performance_summary', count(*) FROM monthly_sales
UNION ALL SELECT 'analytics', 'customer_lifetime_value', count(*) FROM customer_value
UNION ALL SELECT 'analytics', 'product_performance_analytics', count(*) FROM product_performance
UNION ALL SELECT 'analytics', 'customer_activity_insights', count(*) FROM customer_engagement
UNION ALL SELECT 'analytics', 'monthly_revenue_trends', count(*) FROM revenue_trends
