-- For each document, the words inside an occurrence of 13 consecutive words of a benchmark item, or
-- of a whole shorter item, and the items that occur.
WITH split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), item_windows AS (
    SELECT item_id, least(len(words), 13) AS width, unnest([
        array_to_string(words[i : i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))
    ]) AS passage
    FROM split WHERE item_id IS NOT NULL AND len(words) > 0
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split WHERE doc_id IS NOT NULL
), text_windows AS (
    SELECT doc_id, width, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS passage
    FROM placed, (SELECT DISTINCT width FROM item_windows)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM text_windows JOIN item_windows USING (width, passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hit_words USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
