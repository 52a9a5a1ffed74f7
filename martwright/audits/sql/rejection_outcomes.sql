WITH rejections AS (
    SELECT feed, id, count(*) AS rejected_rows, max(loaded_at) AS last_rejected_at,
           max((loaded_at, change_seq)) AS place
    FROM logged_rows
    WHERE record_status <> 'VALID' AND id IS NOT NULL AND change_action <> 'DELETE'
    GROUP BY ALL
), fixes AS (
    SELECT feed, id, min(loaded_at) AS fixed_at
    FROM rejections JOIN accepted_rows USING (feed, id)
    WHERE change_action <> 'DELETE' AND (loaded_at, change_seq) > place
    GROUP BY ALL
)
SELECT feed, id AS record_id, rejected_rows, last_rejected_at,
       CASE WHEN fixed_at IS NOT NULL THEN 'FIXED' WHEN inserted_at IS NOT NULL THEN 'STALE'
            ELSE 'MISSING' END AS outcome, fixed_at
FROM rejections LEFT JOIN fixes USING (feed, id) LEFT JOIN valid_records USING (feed, id)
