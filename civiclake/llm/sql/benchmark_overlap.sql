-- Every window of every item, joined to every stretch of a document of the same width.
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT is_item, id, width,
        unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + width], ' ')
                FOR i IN range(len(words) - width + 1)]) AS stretch
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT d.id AS doc_id, i.id AS item_id, d.start, d.width, d.start - i.start AS shift
    FROM stretches d JOIN stretches i ON d.stretch = i.stretch
    WHERE i.is_item AND NOT d.is_item
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
        list_sort(list(DISTINCT CAST(item_id AS VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM hits)
    GROUP BY doc_id
), matches AS (
    SELECT doc_id, max(start + width) - min(start) AS words, min(start) AS start
    FROM (
        SELECT *,
            start - row_number() OVER (PARTITION BY doc_id, item_id, shift ORDER BY start) AS run
        FROM hits)
    GROUP BY doc_id, item_id, shift, run
), longest AS (
    SELECT * FROM matches
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY words DESC, start DESC) = 1
)
SELECT id AS doc_id,
    len(split.words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * covered.n_hit >= len(split.words), false) AS contaminated,
    longest.words AS longest_match_words,
    longest.start AS longest_match_start
FROM split
LEFT JOIN covered ON covered.doc_id = id
LEFT JOIN longest ON longest.doc_id = id
WHERE NOT is_item
