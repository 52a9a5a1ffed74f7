WITH buyers AS (
    SELECT customer_id, (DATE '2024-02-01' - max(order_date))::INT AS recency_days,
           count(*) AS frequency, sum(total_amount)::DECIMAL(20, 2) AS monetary
    FROM valid_orders JOIN valid_customers USING (customer_id)
    WHERE order_date < DATE '2024-02-01' GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
