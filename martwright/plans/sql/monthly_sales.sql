-- Quotients are rounded in whole cents, because DuckDB divides decimals as doubles.
WITH months AS (
    SELECT date_trunc('month', order_date) AS starts, count(*) AS line_count,
           count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_from || customer_id) AS buyers, sum(quantity) AS units,
           (100 * sum(total_amount))::HUGEINT AS cents, sum(gross_amount) AS gross
    FROM sales_fact GROUP BY ALL
)
SELECT year(starts)::INT AS year, month(starts)::INT AS month, quarter(starts)::INT AS quarter,
       order_count AS total_orders, buyers AS unique_customers, units::BIGINT AS total_units_sold,
       (cents * 0.01)::DECIMAL(20, 2) AS total_revenue, gross::DECIMAL(20, 2) AS total_gross_amount,
       ((2 * cents + line_count) // (2 * line_count) * 0.01)::DECIMAL(20, 2) AS avg_order_value,
       ((2 * cents + buyers) // nullif(2 * buyers, 0) * 0.01)::DECIMAL(20, 2)
           AS revenue_per_customer
FROM months
