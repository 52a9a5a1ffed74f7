WITH sold AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, category, product_id, product_name,
           sum(quantity)::BIGINT AS units, sum(gross)::DECIMAL(20, 2) AS gross_revenue
    FROM valid_sales GROUP BY ALL
)
SELECT month_start, category,
       (row_number() OVER (shelf ORDER BY gross_revenue DESC, product_id))::INT AS position,
       product_id, product_name, units, gross_revenue,
       gross_revenue / nullif(sum(gross_revenue) OVER shelf, 0) AS category_share
FROM sold WINDOW shelf AS (PARTITION BY month_start, category) QUALIFY position <= 5
