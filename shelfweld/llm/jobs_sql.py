"""DuckDB reference queries for the deduplication jobs, computed by brute force over every shingle and window."""

import string

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWER_TEXT_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_WORD_POSITIONS_SQL = "SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts"
_DOC_WINDOW_SQL = "PARTITION BY doc_id ORDER BY place"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ({_DOC_WINDOW_SQL} ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM ({_WORD_POSITIONS_SQL}) QUALIFY place <= greatest(n_words - 5, 0)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
reach AS (SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""

REPEATED_STRINGS = f"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents),
windows AS MATERIALIZED (
    SELECT doc_id, place, md5_number(bytes[place + 1:place + 200]) AS run
    FROM (SELECT doc_id, bytes, unnest(range(n_bytes - 199)) AS place FROM texts)),
cuts AS (
    SELECT doc_id, place, false AS is_end FROM windows
    WHERE run IN (SELECT run FROM windows GROUP BY run HAVING count(*) > 1)
    UNION ALL SELECT doc_id, n_bytes, true FROM texts),
gaps AS MATERIALIZED (
    SELECT doc_id, place, lag(place + 200, 1, 0) OVER ({_DOC_WINDOW_SQL}) AS since FROM cuts
    QUALIFY since = 0 OR since < place OR is_end)
SELECT doc_id, n_bytes, n_bytes - sum(place - since)::BIGINT AS n_removed, count(*) - 1 AS n_spans,
       sha256(unhex(string_agg(hex(bytes[since + 1:place]), '' ORDER BY place))) AS kept_sha256
FROM texts JOIN gaps USING (doc_id) GROUP BY doc_id, n_bytes"""

SEEN_PASSAGES = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS words FROM documents),
windows AS (
    SELECT *, md5_number(string_agg(word, ' ') OVER ({_DOC_WINDOW_SQL} ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS run
    FROM ({_WORD_POSITIONS_SQL})),
starts AS (SELECT *, place + 50 <= n_words AND min(doc_id) OVER (PARTITION BY run) < doc_id AS seen FROM windows),
marked AS (SELECT *, bool_or(seen) OVER ({_DOC_WINDOW_SQL} ROWS 49 PRECEDING) AS gone FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""
