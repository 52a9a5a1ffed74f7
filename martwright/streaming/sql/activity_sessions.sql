WITH seen AS (
    SELECT DISTINCT id, record.text_2 AS customer_id, record.text_3 AS kind, record.as_time AS t
    FROM accepted_rows
    WHERE feed = 'user_activity' AND change_action = 'INSERT' AND NOT is_update
), gaps AS (
    SELECT *, t > lag(t) OVER (PARTITION BY customer_id ORDER BY t) + INTERVAL 30 MINUTE AS is_new
    FROM seen
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY customer_id ORDER BY t) AS session_no
    FROM gaps
)
SELECT customer_id, min(t) AS session_start, max(t) AS session_end, count(*) AS activities,
       count(*) FILTER (kind = 'view') AS views, count(*) FILTER (kind = 'purchase') AS purchases
FROM numbered GROUP BY customer_id, session_no
