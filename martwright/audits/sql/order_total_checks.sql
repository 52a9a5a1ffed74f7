SELECT order_id, total_amount, count(order_item_id) AS line_count,
       count(order_item_id) - count(price) AS unpriced_lines,
       sum(quantity * price)::DECIMAL(20, 2) AS lines_gross,
       (total_amount - lines_gross)::DECIMAL(20, 2) AS difference,
       CASE WHEN line_count = 0 THEN 'NO_LINES' WHEN unpriced_lines > 0 THEN 'UNPRICED'
            ELSE ['UNDER', 'MATCH', 'OVER'][sign(difference) + 2] END AS status
FROM valid_orders LEFT JOIN valid_lines USING (order_id) LEFT JOIN valid_products USING (product_id)
GROUP BY order_id, total_amount
