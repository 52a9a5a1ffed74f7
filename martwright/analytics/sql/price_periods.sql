WITH prices AS (
    SELECT id AS product_id, loaded_at AS valid_from, lead(loaded_at) OVER in_order AS valid_to,
           became.as_money AS price, was.as_money AS previous_price,
           row_number() OVER in_order = 1 AS is_first
    FROM state_changes
    WHERE feed = 'products' AND was.as_money IS DISTINCT FROM became.as_money
    WINDOW in_order AS (PARTITION BY id ORDER BY loaded_at)
)
SELECT * EXCLUDE (is_first), (
    SELECT coalesce(sum(quantity), 0) FROM valid_lines l JOIN valid_orders USING (order_id)
    WHERE l.product_id = p.product_id AND (is_first OR order_date >= valid_from)
      AND order_date < coalesce(valid_to, 'infinity')
)::BIGINT AS units
FROM prices p WHERE price IS NOT NULL
