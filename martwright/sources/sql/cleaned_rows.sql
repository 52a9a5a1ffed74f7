-- The accepted rows, their cleaned fields other than the id gathered in `record`.
WITH recased AS (
    SELECT *, [
        array_to_string([
            upper(word[1]) || word[2:]
            FOR word IN regexp_extract_all(lower(t), '([^[:space:][:punct:]]|[''`=])*(?s:.)?')
        ], '') FOR t IN [text_2, text_3]
    ] AS titled
    FROM checked_rows
    WHERE record_status = 'VALID'
)
SELECT feed, id, change_seq, change_action, is_update, loaded_at, file_name, landed_at, {
    'text_2': CASE WHEN feed = 'customers' THEN titled[1] ELSE text_2 END,
    'text_3': CASE WHEN feed IN ('customers', 'products') AND text_3 <> '' THEN titled[2]
                   WHEN feed = 'user_activity' THEN lower(text_3)
                   WHEN feed <> 'orders' THEN text_3 END,
    'as_date': CASE WHEN feed IN ('customers', 'orders') THEN as_date END,
    'as_money': CASE WHEN feed IN ('products', 'orders') THEN as_money END,
    'as_count': CASE WHEN feed = 'order_items' THEN as_count END,
    'as_time': CASE WHEN feed = 'user_activity' THEN as_time END
} AS record
FROM recased
