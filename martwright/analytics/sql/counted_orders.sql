-- The valid orders with their number of valid lines.
SELECT *, (SELECT count(*) FROM valid_lines l WHERE l.order_id = o.order_id) AS line_count
FROM valid_orders o
