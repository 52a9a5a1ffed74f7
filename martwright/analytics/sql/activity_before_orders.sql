SELECT order_id, o.customer_id,
       count(*) FILTER (activity_time >= order_date - 7) AS activities_7d,
       count(*) FILTER (activity_time >= order_date - 7 AND activity_type = 'view') AS views_7d,
       max(activity_time) AS last_activity_time,
       arg_max(activity_type, (activity_time, activity_id)) AS last_activity_type
FROM valid_orders o
LEFT JOIN valid_activities a ON a.customer_id = o.customer_id AND activity_time < order_date
GROUP BY order_id, o.customer_id
