-- The records that differ after a batch from before it. The side where one is absent is null.
SELECT b.loaded_at, feed, id, earlier.record AS was, later.record AS became
FROM (SELECT batch_no + 1 AS batch_no, feed, id, record FROM valid_states) earlier
FULL JOIN (SELECT batch_no, feed, id, record FROM valid_states) later USING (batch_no, feed, id)
JOIN batches b USING (batch_no)
WHERE earlier.record IS DISTINCT FROM later.record
