WITH first_sent AS (
    SELECT * FROM accepted_rows WHERE change_action <> 'DELETE'
    QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY loaded_at, change_seq) = 1
)
SELECT l.id AS order_item_id, l.record.text_2 AS order_id, l.record.as_count AS quantity,
       l.loaded_at AS line_loaded_at, o.record.as_date AS order_date,
       o.record.as_money AS total_amount,
       CASE WHEN o.id IS NOT NULL THEN greatest(l.loaded_at, o.loaded_at) END AS matched_at,
       o.loaded_at > l.loaded_at AS waited
FROM first_sent l LEFT JOIN first_sent o ON o.feed = 'orders' AND o.id = l.record.text_2
WHERE l.feed = 'order_items'
