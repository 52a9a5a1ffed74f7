SELECT feed, loaded_at, record_status, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY feed, loaded_at) AS share
FROM logged_rows GROUP BY feed, loaded_at, record_status
