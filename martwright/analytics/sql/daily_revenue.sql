WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS d
    FROM valid_orders
), days AS (
    SELECT d, count(order_id) AS n, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM calendar LEFT JOIN valid_orders ON order_date = d GROUP BY d
)
SELECT t.d AS full_date, isodow(t.d) > 5 AS is_weekend, t.n AS total_orders, t.revenue,
       (sum(t.revenue) OVER (ORDER BY t.d RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(20, 2)
           AS revenue_7d,
       (sum(t.revenue) OVER (PARTITION BY year(t.d) ORDER BY t.d))::DECIMAL(20, 2) AS ytd_revenue,
       e.revenue AS revenue_year_before
FROM days t LEFT JOIN days e ON e.d = t.d - 364
