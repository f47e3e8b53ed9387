WITH texts AS (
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
item_starts AS (
    SELECT id, words, least(len(words), 10) AS width, unnest(range(len(words) - width + 1)) AS start
    FROM texts
    WHERE is_item AND len(words) > 0
),
document_widths AS (
    SELECT id, words, unnest((SELECT list(DISTINCT width) FROM item_starts)) AS width
    FROM texts
    WHERE NOT is_item
),
document_windows AS (
    SELECT id, width, unnest(
        list_transform(
            range(len(words) - width + 1),
            lambda i: {start: i, passage: array_to_string(words[i + 1:i + width], ' ')}
        ),
        recursive := true
    )
    FROM document_widths
),
hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM document_windows d
    JOIN item_starts i ON d.passage = array_to_string(i.words[i.start + 1:i.start + i.width], ' ')
)
SELECT
    id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM texts
LEFT JOIN hit_words USING (id)
WHERE NOT is_item
GROUP BY id
