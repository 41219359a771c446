"""Unoptimized DuckDB SQL reference implementations of selected queries."""

EXACT_DEDUP_SQL = r"""
WITH spaced AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM spaced
"""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT row_no, place,
           string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
               AS passage
    FROM words
    QUALIFY place + 35 <= n_words
), repeated AS (
    SELECT row_no, place, true AS is_repeated FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1
), kept AS (
    SELECT row_no, place, word
    FROM words LEFT JOIN repeated USING (row_no, place)
    QUALIFY count(is_repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) = 0
), rejoined AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN rejoined USING (row_no)
"""
