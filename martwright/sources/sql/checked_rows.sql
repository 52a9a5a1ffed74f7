-- Every row of the change logs and the landed files: trimmed (id, text_2, text_3), typed in
-- each possible way, and with its status.
WITH trimmed AS (
    SELECT *, nullif(trim(field_1, ' '), '') AS id, trim(field_2, ' ') AS text_2,
           trim(field_3, ' ') AS text_3, trim(field_4, ' ') AS text_4,
           CASE WHEN feed = 'orders' THEN text_3 ELSE text_4 END AS day_text,
           regexp_full_match(text_4, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number
    FROM (SELECT * FROM feed_rows UNION ALL BY NAME SELECT * FROM landed_rows)
), typed AS (
    SELECT *,
           CASE WHEN day_text NOT LIKE '%0000%' AND regexp_full_match(
                    day_text, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d-[A-Za-z]{3}-\d{4}')
                THEN try_strptime(day_text, ['%Y-%m-%d', '%m/%d/%Y', '%d-%b-%Y'])::DATE
           END AS as_date,
           CASE WHEN text_4 NOT LIKE '0000%' AND regexp_full_match(text_4, '\d{4}-\d\d-\d\d'
                    || '([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?')
                THEN try_cast(regexp_extract(text_4, '^.{10}(.[\d:]+(\.\d{1,6})?)?') AS TIMESTAMP)
           END AS as_time,
           CASE WHEN is_number THEN try_cast(text_4 AS DECIMAL(10, 2)) END AS as_money,
           CASE WHEN is_number THEN try_cast(try_cast(text_4 AS DECIMAL(38, 0)) AS BIGINT)
           END AS as_count,
           coalesce(text_2, '') = '' AS blank_2, coalesce(text_3, '') = '' AS blank_3
    FROM trimmed
)
SELECT *, coalesce(CASE feed
    WHEN 'customers' THEN CASE
        WHEN id IS NULL THEN 'CUSTOMER_ID NULL' WHEN blank_2 THEN 'NAME NULL'
        WHEN as_date IS NULL THEN 'INVALID DATE' END
    WHEN 'products' THEN CASE
        WHEN id IS NULL THEN 'PRODUCT_ID NULL' WHEN blank_2 THEN 'PRODUCT_NAME NULL'
        WHEN blank_3 THEN 'CATEGORY NULL' WHEN as_money IS NULL THEN 'INVALID PRICE'
        WHEN as_money < 0 THEN 'NEGATIVE PRICE' END
    WHEN 'orders' THEN CASE
        WHEN id IS NULL THEN 'ORDER_ID NULL' WHEN blank_2 THEN 'CUSTOMER_ID NULL'
        WHEN as_date IS NULL THEN 'INVALID DATE' WHEN as_money IS NULL THEN 'INVALID AMOUNT'
        WHEN as_money < 0 THEN 'NEGATIVE AMOUNT' END
    WHEN 'order_items' THEN CASE
        WHEN id IS NULL THEN 'ORDER_ITEM_ID NULL' WHEN blank_2 THEN 'ORDER_ID NULL'
        WHEN blank_3 THEN 'PRODUCT_ID NULL' WHEN as_count IS NULL THEN 'INVALID QUANTITY'
        WHEN as_count <= 0 THEN 'NON-POSITIVE QUANTITY' END
    WHEN 'user_activity' THEN CASE
        WHEN id IS NULL THEN 'ACTIVITY_ID NULL' WHEN blank_2 THEN 'CUSTOMER_ID NULL'
        WHEN blank_3 THEN 'ACTIVITY_TYPE NULL' WHEN as_time IS NULL THEN 'INVALID TIMESTAMP' END
    END, 'VALID') AS record_status
FROM typed
