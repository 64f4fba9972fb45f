"""Reference DuckDB SQL for validating the exact (non-approximate) results of the corpus jobs."""

_LOWERCASE_TEXT_SQL = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
)"""
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

LICENSE_PHRASES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
places AS (
    SELECT doc_id, place, CASE
        WHEN [word, lead(word) OVER onward] = ['cc', 'by'] THEN 'cc-by'
        ELSE CASE concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward)
            WHEN 'general public license' THEN 'gpl'
            WHEN 'all rights reserved' THEN 'reserved'
        END
    END AS label
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item_id, size,
        unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM items WHERE size > 0
),
phrases AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS place,
        unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
    FROM phrases JOIN windows USING (size, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
    n_hit - len(list_intersect(list(word), list(word + 1))) AS n_spans
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id, 2 * count(*) = a.n_shingles + b.n_shingles AS is_equal
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, n_shingles,
    (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links,
    least(doc_id, (SELECT min(other_id) FROM links WHERE links.doc_id = sizes.doc_id AND is_equal))
        AS representative_id
FROM sizes
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        CASE WHEN strlen(html) >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
