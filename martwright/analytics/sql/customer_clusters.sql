-- DuckDB's levenshtein counts bytes, so it only narrows down the pairs that are checked by letter.
WITH RECURSIVE near AS (
    SELECT a.customer_id AS here, b.customer_id AS there, a.name AS longer, b.name AS shorter,
           length(a.name) - length(b.name) AS extra
    FROM valid_customers a JOIN valid_customers b ON a.city = b.city AND a.city <> ''
    WHERE CASE WHEN extra IN (0, 1) AND here <> there THEN levenshtein(a.name, b.name) <= 4 END
), links AS (
    SELECT unnest([here, there]) AS here, unnest([there, here]) AS there
    FROM near
    WHERE list_bool_or([
        longer[:i - 1] = shorter[:i - 1] AND longer[i + 1:] = shorter[i + 1 - extra:]
        FOR i IN generate_series(1, length(longer))
    ])
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM valid_customers
    UNION
    SELECT customer_id, there FROM reach JOIN links ON here = reached
)
SELECT r.customer_id, first(reached ORDER BY signup_date, reached) AS cluster_id,
       count(*) AS cluster_size
FROM reach r JOIN valid_customers c ON c.customer_id = reached GROUP BY ALL
