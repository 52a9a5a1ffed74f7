-- The line that wins for each record in the landed files, and when the record first landed.
SELECT feed, id, record, file_name, min(landed_at) OVER same_id AS load_timestamp
FROM cleaned_rows WHERE file_name IS NOT NULL
WINDOW same_id AS (PARTITION BY feed, id)
QUALIFY 1 = row_number() OVER (
    same_id ORDER BY landed_at DESC, file_name DESC, record.text_2 DESC,
    record.text_3 DESC NULLS LAST, record DESC
)
