-- Each unbroken stretch for which a product was valid, and so held one surrogate key.
SELECT id AS product_id, loaded_at AS issued_at,
       lead(loaded_at) OVER (PARTITION BY id ORDER BY loaded_at) AS retired_at
FROM state_changes
WHERE feed = 'products' AND (was IS NULL OR became IS NULL)
QUALIFY was IS NULL
