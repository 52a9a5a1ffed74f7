WITH framed AS (
    SELECT *, (100 * total_revenue)::HUGEINT AS cents,
           lag((100 * total_revenue)::HUGEINT) OVER months AS cents_before,
           list((100 * total_revenue)::HUGEINT) OVER (months ROWS 2 PRECEDING) AS recent
    FROM monthly_sales
    WINDOW months AS (ORDER BY year, month)
)
SELECT year, month, quarter, total_orders, unique_customers, total_units_sold, total_revenue,
       total_gross_amount AS total_gross_revenue,
       (cents_before * 0.01)::DECIMAL(20, 2) AS prev_month_revenue,
       ((20000 * abs(cents - cents_before) + cents_before) // nullif(2 * cents_before, 0)
           * sign(cents - cents_before) * 0.01)::DECIMAL(20, 2) AS revenue_growth_pct,
       ((2 * list_sum(recent) + len(recent)) // (2 * len(recent)) * 0.01)::DECIMAL(20, 2)
           AS rolling_3m_avg_revenue,
       (SELECT sum(e.total_revenue) FROM framed e
        WHERE e.year = f.year AND e.month <= f.month)::DECIMAL(20, 2) AS ytd_revenue
FROM framed f
