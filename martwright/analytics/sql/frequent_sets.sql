WITH twos AS (
    SELECT a.order_id, [a.product_id, b.product_id] AS items
    FROM basket_contents a
    JOIN basket_contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 5
), threes AS (
    SELECT order_id, list_append(items, product_id) AS items
    FROM twos JOIN basket_contents USING (order_id) WHERE product_id > twos.items[-1]
    QUALIFY count(*) OVER (PARTITION BY twos.items, product_id) >= 5
), fours AS (
    SELECT order_id, list_append(items, product_id) AS items
    FROM threes JOIN basket_contents USING (order_id) WHERE product_id > threes.items[-1]
    QUALIFY count(*) OVER (PARTITION BY threes.items, product_id) >= 5
)
SELECT len(items)::INT AS set_size, items[1] AS product_1, items[2] AS product_2,
       items[3] AS product_3, items[4] AS product_4, count(*) AS baskets
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY items
