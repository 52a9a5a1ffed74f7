WITH logins AS (
    SELECT *, activity_time::DATE AS activity_date,
           min(activity_time) FILTER (activity_type = 'login')
               OVER (PARTITION BY customer_id, activity_date) AS step_one
    FROM valid_activities
), views AS (
    SELECT *, min(activity_time) FILTER (activity_type = 'view' AND activity_time >= step_one)
                  OVER (PARTITION BY customer_id, activity_date) AS step_two
    FROM logins
)
SELECT activity_date, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) FILTER (step_one IS NOT NULL) AS logged_in,
       count(DISTINCT customer_id) FILTER (step_two IS NOT NULL) AS viewed,
       count(DISTINCT customer_id) FILTER (activity_type = 'purchase' AND activity_time >= step_two)
           AS purchased,
       purchased / nullif(logged_in, 0) AS conversion
FROM views GROUP BY activity_date
