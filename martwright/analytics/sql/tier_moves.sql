WITH progress AS (
    SELECT DISTINCT customer_id, order_date AS reached_on, count(*) OVER so_far AS total_orders,
           (sum(total_amount * line_count) OVER so_far)::DECIMAL(20, 2) AS total_spend
    FROM counted_orders JOIN valid_customers USING (customer_id) WHERE line_count > 0
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date)
), graded AS (
    SELECT *, (SELECT arg_max(tier, least_spend) FROM value_tiers
               WHERE total_spend >= least_spend AND total_orders >= least_orders) AS to_tier
    FROM progress
)
SELECT customer_id, reached_on,
       lag(to_tier, 1, 'BRONZE') OVER (PARTITION BY customer_id ORDER BY reached_on) AS from_tier,
       to_tier, total_orders, total_spend
FROM graded QUALIFY from_tier <> to_tier
