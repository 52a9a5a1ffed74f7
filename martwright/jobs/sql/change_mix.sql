SELECT feed, loaded_at,
       CASE change_action WHEN 'INSERT' THEN if(is_update, 'UPDATE', 'INSERT')
                          WHEN 'DELETE' THEN if(is_update, 'SKIP', 'DELETE') END AS change_type,
       count(*) AS row_count, count(DISTINCT nullif(trim(field_1, ' '), '')) AS id_count
FROM feed_rows GROUP BY ALL
