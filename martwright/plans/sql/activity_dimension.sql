-- The activity dimension, without its surrogate keys.
SELECT a.id AS activity_id, c.customer_id, c.customer_from,
       a.record.text_3 AS activity_type, a.record.as_time AS activity_time
FROM valid_records a
LEFT JOIN customer_versions c ON c.customer_id = a.record.text_2
      AND c.customer_from <= a.changed_at AND a.changed_at < coalesce(c.closed_at, 'infinity')
WHERE a.feed = 'user_activity'
