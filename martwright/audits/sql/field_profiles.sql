WITH fields AS (
    SELECT feed, unnest(names) AS column_name, unnest([1, 2, 3, 4]) AS place
    FROM (VALUES ('customers', ['customer_id', 'name', 'city', 'signup_date']),
                 ('products', ['product_id', 'product_name', 'category', 'price']),
                 ('orders', ['order_id', 'customer_id', 'order_date', 'total_amount']),
                 ('order_items', ['order_item_id', 'order_id', 'product_id', 'quantity']),
                 ('user_activity', ['activity_id', 'customer_id', 'activity_type', 'activity_time'])
    ) AS feeds(feed, names)
), cells AS (
    SELECT feed, column_name, change_seq, [field_1, field_2, field_3, field_4][place] AS raw,
           nullif(trim(raw, ' '), '') AS content
    FROM fields LEFT JOIN feed_rows USING (feed)
), counted AS (
    SELECT *, count(content) OVER (PARTITION BY feed, column_name, content) AS frequency FROM cells
)
SELECT feed, column_name, count(change_seq) AS row_count,
       count(change_seq) - count(raw) AS null_count, count(raw) - count(content) AS blank_count,
       count(*) FILTER (raw <> content) AS padded_count, max(length(raw))::INT AS max_length,
       count(DISTINCT content) AS distinct_count,
       first(content ORDER BY frequency DESC, content) AS top_value, max(frequency) AS top_count
FROM counted GROUP BY ALL
