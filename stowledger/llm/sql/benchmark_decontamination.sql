-- How many words of each document lie in 13 consecutive words of a benchmark item, or in a whole shorter item.
WITH texts AS (
    SELECT role, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS role, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE role = 'item' AND len(words) > 0
), windows AS (
    SELECT role, id, place, width,
           string_agg(word, ' ') OVER (PARTITION BY role, id, width, content_hash ORDER BY place
                                       ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS content
    FROM (SELECT DISTINCT role, id, hash(words) AS content_hash, len(words) AS n_words,
                          unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    JOIN widths ON role = 'document' OR width = least(n_words, 13)
    QUALIFY place + width - 1 <= n_words
), hits AS (
    SELECT found.id, item.id::VARCHAR AS item_id, unnest(range(found.place, found.place + found.width)) AS place
    FROM windows found JOIN windows item USING (content)
    WHERE found.role = 'document' AND item.role = 'item'
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE role = 'document') LEFT JOIN hits USING (id)
GROUP BY id, n_words
