SELECT order_id, o.customer_id, order_date, total_amount, customer_from, name, city
FROM valid_orders o
LEFT JOIN (
    SELECT *, if(customer_from = min(customer_from) OVER (PARTITION BY customer_id),
                 TIMESTAMP '-infinity', customer_from) AS applies_from
    FROM customer_versions
) v ON v.customer_id = o.customer_id
   AND order_date >= applies_from AND order_date < coalesce(closed_at, 'infinity')
