-- The accepted rows with their cleaned fields written out as text.
SELECT feed, change_seq, change_action, loaded_at, id AS field_1, record.text_2 AS field_2,
       IF(feed = 'orders', record.as_date::VARCHAR, record.text_3) AS field_3,
       coalesce(record.as_money::VARCHAR, record.as_count::VARCHAR, record.as_date::VARCHAR,
                strftime(record.as_time, '%Y-%m-%d %H:%M:%S.%f')) AS field_4
FROM accepted_rows
