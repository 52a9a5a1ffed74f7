SELECT feed, loaded_at, id AS record_id, count(DISTINCT change_seq) AS deliveries,
       count(DISTINCT record) AS variants, max(change_seq) AS last_change_seq
FROM accepted_rows WHERE change_action = 'INSERT' AND NOT is_update
GROUP BY ALL HAVING deliveries > 1
