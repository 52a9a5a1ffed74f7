-- Every batch of any feed, numbered in order.
SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS batch_no
FROM (SELECT DISTINCT loaded_at FROM feed_rows)
