SELECT feed, 'VALID' AS record_status, field_1, field_2, field_3, field_4, loaded_at
FROM accepted_texts
QUALIFY change_action <> 'DELETE'
    AND 1 = row_number() OVER (PARTITION BY feed, field_1 ORDER BY loaded_at DESC, change_seq DESC)
UNION ALL
SELECT feed, error_message, field_1, field_2, field_3, field_4, load_timestamp FROM quarantined_rows
