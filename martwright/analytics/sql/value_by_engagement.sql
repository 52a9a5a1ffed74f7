SELECT v.city, customer_tier, coalesce(e.engagement_status, 'NO ACTIVITY') AS engagement_status,
       count(*) AS customers, sum(total_orders)::BIGINT AS total_orders,
       coalesce(sum(total_spend), 0)::DECIMAL(20, 2) AS total_spend,
       coalesce(sum(total_activities), 0)::BIGINT AS total_activities
FROM customer_value v LEFT JOIN customer_engagement e USING (customer_id)
GROUP BY ALL
