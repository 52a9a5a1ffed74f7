-- Every upsert into the sales fact, and when, if ever, its line next left the order.
SELECT l.loaded_at, l.id AS order_item_id, o.id AS order_id, c.customer_id, c.customer_from,
       p.id AS product_id, k.issued_at AS product_from, o.record.as_date AS order_date,
       l.became.as_count AS quantity, o.record.as_money AS total_amount,
       (l.became.as_count * p.record.as_money)::DECIMAL(10, 2) AS gross_amount,
       (SELECT min(x.loaded_at) FROM state_changes x
        WHERE x.feed = l.feed AND x.id = l.id AND x.loaded_at > l.loaded_at
          AND x.became.text_2 IS DISTINCT FROM o.id) AS removed_at
FROM state_changes l
JOIN valid_states o ON o.feed = 'orders' AND o.id = l.became.text_2 AND o.loaded_at = l.loaded_at
LEFT JOIN valid_states p
       ON p.feed = 'products' AND p.id = l.became.text_3 AND p.loaded_at = l.loaded_at
LEFT JOIN product_lifetimes k ON k.product_id = p.id
      AND k.issued_at <= l.loaded_at AND l.loaded_at < coalesce(k.retired_at, 'infinity')
LEFT JOIN customer_versions c ON c.customer_id = o.record.text_2
      AND c.customer_from <= l.loaded_at AND l.loaded_at < coalesce(c.closed_at, 'infinity')
WHERE l.feed = 'order_items'
