-- Every version of every customer. `closed_at` is null on a current one.
SELECT id AS customer_id, became.text_2 AS name, became.text_3 AS city,
       became.as_date AS signup_date, loaded_at AS customer_from,
       lead(loaded_at) OVER (PARTITION BY id ORDER BY loaded_at) AS closed_at
FROM state_changes
WHERE feed = 'customers'
QUALIFY became IS NOT NULL
