-- The product dimension, without its surrogate key.
SELECT p.* EXCLUDE (load_timestamp), r.inserted_at AS created_at, r.changed_at AS updated_at
FROM valid_products p JOIN valid_records r ON r.feed = 'products' AND r.id = p.product_id
