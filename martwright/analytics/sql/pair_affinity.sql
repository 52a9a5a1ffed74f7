SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.support AS orders_a, b.support AS orders_b,
       count(*) / a.support AS confidence_a_to_b, count(*) / b.support AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM basket_contents) / (a.support * b.support)
           AS lift
FROM basket_contents a
JOIN basket_contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support HAVING count(*) >= 3
