SELECT *, count(*) OVER (PARTITION BY product_id) AS support
FROM (SELECT DISTINCT order_id, product_id FROM valid_sales)
