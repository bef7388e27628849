"""Brute-force DuckDB reference SQL that returns the same rows as two of the built-in queries."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

TRIGRAM_COMPONENTS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(w) - 1, 2)), lambda i: array_to_string(w[i:i + 2], ' ')
    )) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (shingles JOIN sizes USING (doc_id)) a
    JOIN (shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id, count(*) AS component_size
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAPS = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS w, least(len(w), 10) AS size
    FROM benchmark WHERE len(w) > 0
), texts AS (
    SELECT doc_id, {_WORDS_SQL} AS w FROM documents
), item_windows AS (
    SELECT item, unnest(range(len(w) - size + 1)) AS item_start, unnest(list_transform(
        range(len(w) - size + 1), lambda i: array_to_string(w[i + 1:i + size], ' ')
    )) AS phrase
    FROM items
), text_windows AS (
    SELECT doc_id, size, unnest(range(len(w) - size + 1)) AS start, unnest(list_transform(
        range(len(w) - size + 1), lambda i: array_to_string(w[i + 1:i + size], ' ')
    )) AS phrase
    FROM texts JOIN (SELECT DISTINCT size FROM items) ON size <= len(w)
), hits AS (
    SELECT *, start - row_number() OVER (
        PARTITION BY doc_id, item, start - item_start ORDER BY start
    ) AS run
    FROM text_windows JOIN item_windows USING (phrase)
), matches AS (
    SELECT doc_id, item, range(min(start), max(start + size)) AS positions
    FROM hits GROUP BY doc_id, item, start - item_start, run
), found AS (
    SELECT doc_id, list_unique(flatten(list(positions))) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items, max(len(positions)) AS longest
    FROM matches GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0)::BIGINT AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       found.n_hit IS NOT NULL AS contaminated, coalesce(longest, 0) AS longest_match
FROM texts LEFT JOIN found USING (doc_id)
"""
