WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
numbered AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS word_no
    FROM split
),
ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM numbered
),
item_windows AS (
    SELECT DISTINCT id AS item_id, len(run) AS width, array_to_string(run, ' ') AS passage
    FROM ahead WHERE is_item AND len(run) = least(n_words, 10)
),
doc_windows AS (
    SELECT id, word_no, array_to_string(run[:width], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(run)
    WHERE NOT is_item
),
hits AS (
    SELECT id, item_id, unnest(range(word_no, word_no + width)) AS hit_word
    FROM doc_windows JOIN item_windows USING (passage)
),
found AS (
    SELECT id, count(DISTINCT hit_word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id)
WHERE NOT is_item
