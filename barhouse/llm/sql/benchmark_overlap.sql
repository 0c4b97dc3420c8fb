WITH texts AS (
    SELECT row_number() OVER () AS serial, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), words AS (
    SELECT serial, is_item, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS phrase
    FROM words
), windows AS (
    SELECT DISTINCT id AS item_id, phrase FROM ahead
    WHERE is_item AND len(phrase) = least(n_words, 13)
), probes AS (
    SELECT serial, place, phrase, unnest((SELECT list(DISTINCT len(phrase)) FROM windows)) AS size
    FROM ahead WHERE NOT is_item
), hit_words AS (
    SELECT serial, item_id::VARCHAR AS item, unnest(range(place, place + len(w.phrase))) AS place
    FROM probes p JOIN windows w ON p.phrase[1:size] = w.phrase
), hits AS (
    SELECT serial, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY serial
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (serial)
WHERE NOT is_item
