WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM pair_affinity WHERE 10 * pair_orders >= greatest(orders_a, orders_b)
), reach(product_id, reached) AS (
    SELECT product_id, product_id FROM valid_products
    UNION
    SELECT product_id, there FROM reach JOIN links ON here = reached
)
SELECT product_id, min(reached) AS family_id, count(*) AS family_size FROM reach GROUP BY ALL
