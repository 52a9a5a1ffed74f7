WITH ranked AS (
    SELECT product_id, coalesce(sum(gross), 0)::DECIMAL(20, 2) AS gross_revenue,
           row_number() OVER best_first AS position,
           (sum(gross_revenue) OVER best_first)::DECIMAL(20, 2) AS cumulative_revenue
    FROM valid_products LEFT JOIN valid_sales USING (product_id)
    GROUP BY product_id
    WINDOW best_first AS (ORDER BY gross_revenue DESC, product_id)
)
SELECT *, CASE WHEN cumulative_revenue - gross_revenue < 0.80 * sum(gross_revenue) OVER () THEN 'A'
               WHEN cumulative_revenue - gross_revenue < 0.95 * sum(gross_revenue) OVER () THEN 'B'
               ELSE 'C' END AS abc_class
FROM ranked
