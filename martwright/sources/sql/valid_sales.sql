-- The valid lines whose order and product are valid.
SELECT order_id, product_id, customer_id, order_date, product_name, category, quantity,
       quantity * price AS gross
FROM valid_lines JOIN valid_orders USING (order_id) JOIN valid_products USING (product_id)
