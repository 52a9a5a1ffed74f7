SELECT concat_ws('-', 'ORD', order_id, order_item_id) AS fact_order_key, order_id, order_item_id,
       c.customer_id, p.product_id, order_date, quantity, total_amount,
       (quantity * price)::DECIMAL(10, 2) AS gross_amount
FROM valid_lines l JOIN valid_orders o USING (order_id)
LEFT JOIN valid_customers c ON c.customer_id = o.customer_id
LEFT JOIN valid_products p ON p.product_id = l.product_id
