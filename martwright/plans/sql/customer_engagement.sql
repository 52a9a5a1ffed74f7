-- The engagement mart on 2024-02-01, without its surrogate key.
WITH mix AS (
    SELECT customer_id, name, city, count(*) AS total_activities,
           count_if(activity_type = 'purchase') AS purchase_count,
           count_if(activity_type = 'view') AS view_count,
           count_if(activity_type = 'login') AS login_count,
           count_if(activity_type = 'logout') AS logout_count,
           min(activity_time) AS first_activity_time, max(activity_time) AS last_activity_time,
           DATE '2024-02-01' - max(activity_time)::DATE AS days_since_last_activity
    FROM activity_dimension JOIN customer_versions USING (customer_id, customer_from)
    WHERE closed_at IS NULL
    GROUP BY ALL
)
SELECT *, round(purchase_count / total_activities * 100, 2) AS purchase_conversion_rate,
       (SELECT arg_min(status, most_idle_days) FROM engagement_levels
        WHERE days_since_last_activity <= most_idle_days) AS engagement_status
FROM mix
