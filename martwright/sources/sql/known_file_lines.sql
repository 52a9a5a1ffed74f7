-- The lines of the files that belong to a feed, split at every comma.
SELECT *, split_part(file_name, '/', 1) AS feed, string_split(line_text, ',') AS parts
FROM landing_lines
WHERE feed IN ('customers', 'products', 'orders', 'order_items', 'user_activity')
