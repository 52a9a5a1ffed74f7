-- The monthly sales mart after loading all landed files as one batch.
WITH months AS (
    SELECT date_trunc('month', o.record.as_date) AS starts, count(*) AS line_count,
           count(DISTINCT o.id) AS order_count, count(DISTINCT c.id) AS buyers,
           sum(l.record.as_count) AS units, (100 * sum(o.record.as_money))::HUGEINT AS cents,
           sum(l.record.as_count * p.record.as_money) AS gross
    FROM landed_records l
    JOIN landed_records o ON o.feed = 'orders' AND o.id = l.record.text_2
    LEFT JOIN landed_records c ON c.feed = 'customers' AND c.id = o.record.text_2
    LEFT JOIN landed_records p ON p.feed = 'products' AND p.id = l.record.text_3
    WHERE l.feed = 'order_items'
    GROUP BY ALL
)
SELECT year(starts)::INT AS year, month(starts)::INT AS month, quarter(starts)::INT AS quarter,
       order_count AS total_orders, buyers AS unique_customers, units::BIGINT AS total_units_sold,
       (cents * 0.01)::DECIMAL(20, 2) AS total_revenue, gross::DECIMAL(20, 2) AS total_gross_amount,
       ((2 * cents + line_count) // (2 * line_count) * 0.01)::DECIMAL(20, 2) AS avg_order_value,
       ((2 * cents + buyers) // nullif(2 * buyers, 0) * 0.01)::DECIMAL(20, 2)
           AS revenue_per_customer
FROM months
