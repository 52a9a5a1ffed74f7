WITH ordered AS (
    SELECT customer_id, order_date AS full_date, count(*) AS n, sum(total_amount) AS amount
    FROM valid_orders GROUP BY ALL
), tracked AS (
    SELECT customer_id, activity_time::DATE AS full_date, count(*) AS n
    FROM valid_activities WHERE activity_type = 'purchase' GROUP BY ALL
)
SELECT customer_id, full_date, coalesce(o.n, 0) AS total_orders,
       coalesce(amount, 0)::DECIMAL(20, 2) AS order_amount, coalesce(t.n, 0) AS purchase_events,
       CASE WHEN o.n IS NULL THEN 'NO_ORDER' WHEN t.n IS NULL THEN 'NO_EVENT'
            WHEN o.n = t.n THEN 'MATCHED' ELSE 'COUNT_DIFFERS' END AS status
FROM ordered o FULL JOIN tracked t USING (customer_id, full_date)
