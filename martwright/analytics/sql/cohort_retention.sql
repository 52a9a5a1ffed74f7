WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM valid_customers
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS month_offset, cohort_size,
       count(DISTINCT customer_id) AS buyers, sum(total_amount)::DECIMAL(20, 2) AS revenue,
       buyers / cohort_size AS retention,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset))::DECIMAL(20, 2)
           AS cumulative_revenue
FROM members JOIN valid_orders USING (customer_id) WHERE order_date >= cohort_month
GROUP BY cohort_month, month_offset, cohort_size
