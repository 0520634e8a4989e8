WITH texts AS (
    SELECT row_number() OVER () AS row_no, *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark)
),
numbered AS MATERIALIZED (FROM texts),
windows AS (
    SELECT DISTINCT CAST(id AS VARCHAR) AS item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i : i + 9], ' ')
                FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM numbered
    WHERE is_item AND len(words) > 0
),
runs AS (
    SELECT row_no, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i : i + width - 1], ' ')
                FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM numbered, (SELECT DISTINCT width FROM windows)
    WHERE NOT is_item
),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT row_no, item_id, unnest(range(start, start + width)) AS place
        FROM runs JOIN windows USING (width, run))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM numbered LEFT JOIN hits USING (row_no)
WHERE NOT is_item
