WITH lifetime AS (
    SELECT customer_id, count(*) FILTER (closed_at IS NOT NULL) AS hidden_lines,
           count(DISTINCT order_id) AS lifetime_orders,
           sum(total_amount)::DECIMAL(20, 2) AS lifetime_spend
    FROM sales_fact JOIN customer_versions USING (customer_id, customer_from)
    GROUP BY ALL
)
SELECT customer_id, hidden_lines, total_orders AS mart_orders,
       coalesce(total_spend, 0)::DECIMAL(20, 2) AS mart_spend, lifetime_orders, lifetime_spend,
       customer_tier AS mart_tier,
       (SELECT arg_max(tier, least_spend) FROM value_tiers
        WHERE lifetime_spend >= least_spend AND lifetime_orders >= least_orders) AS lifetime_tier
FROM customer_value JOIN lifetime USING (customer_id)
WHERE hidden_lines > 0
