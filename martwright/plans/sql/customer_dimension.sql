-- The customer dimension, without its surrogate key.
SELECT customer_id, name, city, signup_date, customer_from AS effective_from,
       strftime(coalesce(closed_at, TIMESTAMP '9999-12-31'), '%Y-%m-%d %H:%M:%S') AS effective_to,
       closed_at IS NULL AS is_current
FROM customer_versions
