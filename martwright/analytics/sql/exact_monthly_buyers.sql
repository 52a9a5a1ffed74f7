-- The exact figures that the sketches of orders and buyers estimate.
SELECT period, coalesce(category, 'ALL') AS category, count(*) AS line_count,
       count(DISTINCT order_id) AS exact_orders, count(DISTINCT customer_id) AS exact_buyers
FROM (
    SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'ALL']) AS period
    FROM valid_sales
)
GROUP BY period, ROLLUP (category)
