SELECT grouping(year, category, city)::INT AS grouping_level, year, category, city,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT c.customer_id) AS unique_customers,
       sum(quantity)::BIGINT AS units, sum(quantity * price)::DECIMAL(20, 2) AS gross_revenue
FROM valid_lines
JOIN (SELECT *, year(order_date)::INT AS year FROM valid_orders) o USING (order_id)
LEFT JOIN valid_products USING (product_id)
LEFT JOIN valid_customers c ON c.customer_id = o.customer_id
GROUP BY CUBE (year, category, city) HAVING count(*) > 0
