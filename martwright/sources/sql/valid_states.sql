-- The valid records after each batch, worked out afresh for every batch.
SELECT b.batch_no, b.loaded_at, a.feed, a.id, a.record
FROM batches b JOIN accepted_rows a ON a.loaded_at <= b.loaded_at
QUALIFY a.change_action <> 'DELETE' AND 1 = row_number() OVER (
    PARTITION BY b.batch_no, a.feed, a.id ORDER BY a.loaded_at DESC, a.change_seq DESC
)
