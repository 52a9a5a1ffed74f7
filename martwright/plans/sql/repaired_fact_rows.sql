SELECT f.order_item_id, f.order_id, coalesce(f.customer_id, c.customer_id) AS customer_id,
       coalesce(f.product_id, p.product_id) AS product_id,
       coalesce(f.gross_amount, f.quantity * p.price)::DECIMAL(10, 2) AS gross_amount,
       f.customer_id IS NULL AND c.customer_id IS NOT NULL AS customer_repaired,
       f.product_id IS NULL AND p.product_id IS NOT NULL AS product_repaired
FROM sales_fact f
LEFT JOIN valid_orders o ON o.order_id = f.order_id
LEFT JOIN valid_customers c ON c.customer_id = o.customer_id
LEFT JOIN valid_lines l ON l.order_item_id = f.order_item_id
LEFT JOIN valid_products p ON p.product_id = l.product_id
WHERE f.customer_id IS NULL OR f.product_id IS NULL
