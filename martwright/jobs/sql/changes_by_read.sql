-- What differs between the valid records at the start, just before 2023-11-01, and at the end.
WITH seen AS (
    SELECT feed, read_no, field_1 AS record_id, field_2, field_3, field_4
    FROM accepted_texts, (VALUES (1), (2)) AS reads(read_no)
    WHERE read_no = 2 OR loaded_at < '2023-11-01'
    QUALIFY change_action <> 'DELETE' AND 1 = row_number() OVER (
        PARTITION BY feed, read_no, field_1 ORDER BY loaded_at DESC, change_seq DESC
    )
), remembered AS (
    SELECT * REPLACE (2 AS read_no) FROM seen WHERE seen.read_no = 1
), differences AS (
    SELECT *, 'INSERT' AS change_action FROM (FROM seen EXCEPT FROM remembered)
    UNION ALL
    SELECT *, 'DELETE' FROM (FROM remembered EXCEPT FROM seen)
)
SELECT feed, read_no, record_id, change_action,
       count(*) OVER (PARTITION BY feed, read_no, record_id) = 2 AS is_update,
       field_2, field_3, field_4
FROM differences
