SELECT date_trunc('month', order_date)::DATE AS month_start,
       count(*) FILTER (line_count > 0) AS orders_with_lines,
       sum(if(line_count > 0, total_amount, 0))::DECIMAL(20, 2) AS order_revenue,
       count(*) FILTER (line_count = 0) AS orders_without_lines,
       sum(if(line_count = 0, total_amount, 0))::DECIMAL(20, 2) AS lineless_revenue,
       sum(total_amount * line_count)::DECIMAL(20, 2) AS line_summed_revenue,
       line_summed_revenue / nullif(order_revenue, 0) AS overcount_factor
FROM counted_orders GROUP BY month_start
