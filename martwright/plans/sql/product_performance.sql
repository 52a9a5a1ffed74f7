-- The product mart, without its surrogate key.
WITH sold AS (
    SELECT product_id, product_from AS created_at, count(*) AS line_count,
           count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_from || customer_id) AS buyers, sum(quantity) AS units,
           (100 * sum(gross_amount))::HUGEINT AS cents, sum(total_amount) AS billed
    FROM sales_fact GROUP BY ALL
)
SELECT product_id, product_name, category, price AS unit_price,
       coalesce(order_count, 0) AS total_orders, coalesce(buyers, 0) AS unique_buyers,
       units AS total_units_sold, cents * 0.01 AS total_gross_revenue,
       billed AS total_order_revenue,
       (200 * units + line_count) // (2 * line_count) * 0.01 AS avg_quantity_per_order,
       rank() OVER (ORDER BY cents DESC NULLS FIRST) AS revenue_rank,
       rank() OVER (PARTITION BY category ORDER BY cents DESC NULLS FIRST) AS category_revenue_rank,
       (20000 * cents + sum(cents) OVER ()) // nullif(2 * sum(cents) OVER (), 0) * 0.01
           AS revenue_contribution_pct
FROM product_dimension LEFT JOIN sold USING (product_id, created_at)
