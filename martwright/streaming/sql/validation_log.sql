SELECT feed, loaded_at, rows_read, rows_rejected,
       count(c.id) FILTER (was IS NULL) AS inserted,
       count(c.id) FILTER (was IS NOT NULL AND became IS NOT NULL) AS updated,
       count(c.id) FILTER (became IS NULL) AS deleted, valid_rows
FROM (
    SELECT feed, loaded_at, count(*) AS rows_read,
           count(*) FILTER (record_status <> 'VALID') AS rows_rejected,
           (SELECT count(*) FROM valid_states s
            WHERE s.feed = r.feed AND s.loaded_at = r.loaded_at) AS valid_rows
    FROM logged_rows r GROUP BY feed, loaded_at
) LEFT JOIN state_changes c USING (feed, loaded_at)
GROUP BY ALL
