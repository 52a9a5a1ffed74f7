SELECT date_trunc('hour', activity_time) AS hour_start, activity_type, count(*) AS activities,
       count(DISTINCT customer_id) AS customers
FROM valid_activities GROUP BY ALL
