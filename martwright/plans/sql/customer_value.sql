-- The value mart on 2024-02-01, without its surrogate key.
WITH spending AS (
    SELECT customer_id, customer_from, count(*) AS line_count, count(DISTINCT order_id) AS placed,
           sum(quantity) AS units, (100 * sum(total_amount))::HUGEINT AS cents,
           sum(gross_amount) AS gross, min(order_date) AS first_day, max(order_date) AS last_day,
           1 + date_diff('month', min(order_date), max(order_date)) AS span
    FROM sales_fact GROUP BY ALL
)
SELECT customer_id, name, city, signup_date, DATE '2024-02-01' - signup_date AS days_since_signup,
       coalesce(placed, 0) AS total_orders, units AS total_items_purchased,
       cents * 0.01 AS total_spend, gross AS total_gross_amount,
       (2 * cents + line_count) // (2 * line_count) * 0.01 AS avg_order_value,
       first_day AS first_order_date, last_day AS last_order_date,
       last_day - first_day AS customer_lifetime_days,
       (2 * cents + span) // (2 * span) * 0.01 AS avg_monthly_spend,
       (SELECT arg_max(tier, least_spend) FROM value_tiers
        WHERE coalesce(cents, 0) >= 100 * least_spend
          AND coalesce(placed, 0) >= least_orders) AS customer_tier
FROM customer_versions LEFT JOIN spending USING (customer_id, customer_from)
WHERE closed_at IS NULL
