-- The customer marts of 2024-02-01, sixty days on.
SELECT customer_id, days_since_signup + 60 AS days_since_signup, total_spend, customer_tier,
       e.days_since_last_activity + 60 AS days_since_last_activity,
       e.engagement_status AS previous_status,
       (SELECT arg_min(status, most_idle_days) FROM engagement_levels
        WHERE e.days_since_last_activity + 60 <= most_idle_days) AS engagement_status
FROM customer_value LEFT JOIN customer_engagement e USING (customer_id)
