WITH deleted AS (
    SELECT id, loaded_at FROM accepted_rows WHERE feed = 'customers'
    QUALIFY change_action = 'DELETE' AND NOT is_update
        AND 1 = row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, change_seq DESC)
)
SELECT id AS customer_id, loaded_at AS deleted_at,
       (SELECT count(*) FROM customer_versions v WHERE v.customer_id = d.id) AS versions_blanked,
       (SELECT count(*) FROM valid_activities a WHERE a.customer_id = d.id) AS activities_removed,
       (SELECT count(*) FROM quarantined_rows WHERE d.id = trim(
            CASE feed WHEN 'customers' THEN field_1 WHEN 'user_activity' THEN field_2 END, ' '
       )) AS quarantine_removed,
       (SELECT count(*) FROM sales_fact f WHERE f.customer_id = d.id) AS sales_kept
FROM deleted d
