-- The rows of the stamped tables after an unbroken run, counted by the batch that wrote them.
SELECT table_name, stamp, count(*) AS row_count
FROM (
    SELECT feed || '_valid' AS table_name, inserted_at AS stamp FROM valid_records
    UNION ALL SELECT feed || '_invalid', load_timestamp FROM quarantined_rows
    UNION ALL SELECT 'dim_customers', customer_from FROM customer_versions
    UNION ALL SELECT 'dim_products', updated_at FROM product_dimension
    UNION ALL SELECT 'fact_sales', updated_at FROM sales_fact
)
GROUP BY ALL
