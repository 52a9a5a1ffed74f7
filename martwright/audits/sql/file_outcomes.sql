SELECT file_name, feed, count(*) FILTER (line_no > 1 AND len(parts) = 4) AS rows_loaded,
       count(*) FILTER (line_no > 1 AND len(parts) <> 4) AS rows_skipped,
       min(line_no) FILTER (line_no > 1 AND len(parts) <> 4) AS first_bad_line,
       CASE WHEN rows_skipped = 0 THEN 'LOADED' WHEN rows_loaded = 0 THEN 'LOAD_FAILED'
            ELSE 'PARTIALLY_LOADED' END AS status
FROM known_file_lines GROUP BY file_name, feed
