WITH reviews AS (
    SELECT a.record.text_2 AS customer_id, b.loaded_at, max(a.record.as_time) AS last_activity_time
    FROM (SELECT DISTINCT loaded_at FROM user_activity_raw) b
    JOIN accepted_rows a ON a.loaded_at <= b.loaded_at
    WHERE a.feed = 'user_activity' AND a.change_action <> 'DELETE'
    GROUP BY ALL
), graded AS (
    SELECT *, (SELECT arg_min(status, most_idle_days) FROM engagement_levels
               WHERE loaded_at::DATE - last_activity_time::DATE <= most_idle_days) AS status
    FROM reviews
)
SELECT customer_id, loaded_at,
       lag(status) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS previous_status,
       status AS engagement_status, last_activity_time
FROM graded QUALIFY previous_status IS DISTINCT FROM status
