-- The exact figures that the rolling sketches of active customers estimate.
WITH visits AS (
    SELECT activity_time::DATE AS d, customer_id, count(*) AS n FROM valid_activities GROUP BY ALL
)
SELECT today AS activity_date, sum(n) FILTER (d = today) AS activities,
       count(DISTINCT customer_id) FILTER (d = today) AS active_1d,
       count(DISTINCT customer_id) FILTER (d > today - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d
FROM (SELECT DISTINCT d AS today FROM visits) JOIN visits ON d BETWEEN today - 29 AND today
GROUP BY today
