SELECT order_item_id,
       CASE WHEN s.order_id IS NULL THEN 'MISSING' WHEN r.order_id IS NULL THEN 'ORPHANED'
            ELSE 'STALE' END AS issue,
       CASE WHEN issue = 'STALE' THEN concat_ws(',',
           CASE WHEN s.customer_id IS DISTINCT FROM r.customer_id THEN 'customer_id' END,
           CASE WHEN s.gross_amount IS DISTINCT FROM r.gross_amount THEN 'gross_amount' END,
           CASE WHEN s.order_date <> r.order_date THEN 'order_date' END,
           CASE WHEN s.product_id IS DISTINCT FROM r.product_id THEN 'product_id' END,
           CASE WHEN s.quantity <> r.quantity THEN 'quantity' END,
           CASE WHEN s.total_amount <> r.total_amount THEN 'total_amount' END)
       END AS changed_columns,
       s.gross_amount AS stored_gross, r.gross_amount AS rebuilt_gross
FROM sales_fact s FULL JOIN rebuilt_fact r USING (order_item_id)
WHERE changed_columns IS DISTINCT FROM ''
