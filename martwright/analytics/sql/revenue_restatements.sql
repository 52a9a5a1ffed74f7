WITH order_batches AS (
    SELECT loaded_at, lag(loaded_at) OVER (ORDER BY loaded_at) AS previous
    FROM (SELECT DISTINCT loaded_at FROM orders_raw)
)
SELECT b.loaded_at, date_trunc('month', record.as_date)::DATE AS month_start,
       count(*) FILTER (s.loaded_at < b.loaded_at) AS orders_before,
       count(*) FILTER (s.loaded_at = b.loaded_at) AS orders_after,
       sum(if(s.loaded_at < b.loaded_at, record.as_money, 0))::DECIMAL(20, 2) AS revenue_before,
       sum(if(s.loaded_at = b.loaded_at, record.as_money, 0))::DECIMAL(20, 2) AS revenue_after,
       coalesce(month_start < date_trunc('month', previous), false) AS was_closed
FROM order_batches b JOIN valid_states s ON s.loaded_at IN (b.loaded_at, b.previous)
WHERE s.feed = 'orders'
GROUP BY b.loaded_at, previous, month_start
HAVING orders_before <> orders_after OR revenue_before <> revenue_after
