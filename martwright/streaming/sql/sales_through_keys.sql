SELECT order_item_id, order_id, order_date, strftime(order_date, '%a') AS day_of_week,
       c.customer_id, c.city, c.is_current, p.product_id, p.category, p.price AS current_price,
       quantity, gross_amount
FROM sales_fact f
LEFT JOIN customer_dimension c
       ON c.customer_id = f.customer_id AND c.effective_from = f.customer_from
LEFT JOIN product_dimension p ON p.product_id = f.product_id AND p.created_at = f.product_from
