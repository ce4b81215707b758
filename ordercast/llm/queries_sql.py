"""Brute-force reference implementations of selected corpus queries in DuckDB SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
           max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               ((('0x' || substr(hex, n // 4 * 5 + 1, 5))::INT >> (15 - n % 4 * 5)) & 31) + 1
           ] FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads
"""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS w FROM documents),
listed AS (
    SELECT doc_id, list_distinct([array_to_string(w[n : n + 4], ' ') FOR n IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
),
shingles AS (SELECT doc_id, len(s) AS size, unnest(s) AS shingle FROM listed),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, coalesce(any_value(len(s)), 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN listed USING (doc_id) GROUP BY doc_id
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS w, least(len(w), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, unnest([array_to_string(w[n : n + size - 1], ' ') FOR n IN range(1, len(w) - size + 2)]) AS passage
    FROM items WHERE size > 0
),
passages AS (
    SELECT doc_id, size, unnest(range(1, len(w) - size + 2)) AS start,
           unnest([array_to_string(w[n : n + size - 1], ' ') FOR n IN range(1, len(w) - size + 2)]) AS passage
    FROM docs JOIN (SELECT DISTINCT size FROM items WHERE size > 0) ON size <= len(w)
),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM passages JOIN windows USING (passage))
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
