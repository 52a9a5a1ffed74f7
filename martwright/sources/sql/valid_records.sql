-- The records valid at the end, with the batches that last inserted and last changed them.
SELECT s.feed, s.id, s.record,
       max(c.loaded_at) FILTER (c.was IS NULL) AS inserted_at, max(c.loaded_at) AS changed_at
FROM valid_states s JOIN state_changes c USING (feed, id)
WHERE s.batch_no = (SELECT max(batch_no) FROM batches)
GROUP BY ALL
