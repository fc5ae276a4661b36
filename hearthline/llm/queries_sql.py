"""DuckDB reference implementations of the corpus queries expressible in SQL, used by the tests."""

EXACT_DUPLICATE_REPORT = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW ranked AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""

CONTAMINATION_REPORT = r"""
WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY number ORDER BY first
                               ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS following
    FROM (SELECT is_item, id, number, least(len(words), 13) AS window_size,
                 unnest(words) AS word, unnest(range(len(words))) AS first
          FROM texts)
),
runs AS (
    SELECT is_item, id, number, first, size, array_to_string(following[:size], ' ') AS run
    FROM ahead JOIN (SELECT DISTINCT window_size AS size FROM ahead WHERE is_item)
        ON len(following) >= size AND (size = window_size OR NOT is_item)
),
hits AS (
    SELECT number, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc.number, item.id::VARCHAR AS item,
                 unnest(range(doc.first, doc.first + doc.size)) AS word
          FROM runs doc JOIN runs item ON doc.run = item.run
          WHERE item.is_item AND NOT doc.is_item)
    GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (number)
WHERE NOT is_item
"""

ARCHIVE_REPORT = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           max(page_id) OVER (PARTITION BY payload) AS stored
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, stored, NULL) AS refers_to
FROM (SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM stored AS revisits FROM payloads)
"""
