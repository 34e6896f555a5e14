WITH
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
placed AS (
    SELECT is_item, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
),
windows AS (
    SELECT *, string_agg(word || ' ', '') OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS phrase
    FROM placed
),
occurrences AS (
    SELECT doc.id AS doc_id, item.id AS item_id, doc.place, 10 AS width
    FROM windows doc JOIN windows item USING (phrase)
    WHERE NOT doc.is_item AND item.is_item AND item.place <= item.n - 9
    UNION ALL
    SELECT doc.id, item.id, doc.place, item.n
    FROM windows doc JOIN windows item USING (word)
    WHERE NOT doc.is_item AND item.is_item AND item.n < 10 AND item.place = 1
        AND starts_with(doc.phrase, item.phrase)
),
hits AS (
    SELECT
        doc_id,
        count(DISTINCT word) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM occurrences)
    GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    hits.doc_id IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON doc_id = id
WHERE NOT is_item
