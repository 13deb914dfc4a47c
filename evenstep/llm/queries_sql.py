"""Brute-force DuckDB SQL reference implementations for two of the ``queries``."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _ngrams_sql(table: str, key: str, words: str, size: int) -> str:
    """Build a query that returns one row per word with the n-gram starting at that word.

    ``place`` is the word's position, ``n_words`` the text's word count and ``run`` the n-gram.
    """
    return f"""
    SELECT {key}, place, n_words, list(word) OVER (PARTITION BY row_no ORDER BY place
               ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING) AS run
    FROM (SELECT {key}, row_no, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place
          FROM (SELECT {key}, row_number() OVER () AS row_no, {words} AS words FROM {table}))"""


JACCARD_JOIN = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run FROM ({_ngrams_sql('documents', 'doc_id', _SPACED_WORDS, 3)})
    WHERE len(run) = least(3, n_words)),
sizes AS (
    SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (run) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.n + b.n - common)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""

BENCHMARK_OVERLAP = f"""
WITH runs AS ({_ngrams_sql('documents', 'doc_id', _PLAIN_WORDS, 13)}),
windows AS (
    SELECT item_id::VARCHAR AS item_id, run FROM ({_ngrams_sql('benchmark', 'item_id', _PLAIN_WORDS, 13)})
    WHERE len(run) = least(13, n_words)),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(w.run))) AS hit
    FROM runs d JOIN windows w ON d.run[1] = w.run[1] AND d.run[:len(w.run)] = w.run)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len({_PLAIN_WORDS}) AS n_words FROM documents) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""
