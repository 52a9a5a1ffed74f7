SELECT order_id, customer_id, order_date, total_amount,
       sum(if(change_action = 'DELETE', -1, 1))::BIGINT AS copies
FROM (SELECT DISTINCT ON (change_seq) * FROM orders_raw)
GROUP BY ALL HAVING copies > 0
