"""DuckDB SQL equivalents of the link quality jobs."""

from shelfweld.plans import sql_fragments as sql
from shelfweld.plans.linking_sql import (
    AUTHOR_VERIFIED,
    CASCADE_PAIRS,
    TITLE_KEYS_EQUAL,
    CONTAINS_AUTHOR,
    JOIN_SOURCE_RECORDS,
)
from shelfweld.plans.sql_fragments import key, similarity

_TITLE_COLUMN_BY_SOURCE = {"l1": "title", "l2": "book_title"}
_REVIEWED_PAIRS = (
    f"(SELECT DISTINCT l1_id, l2_id FROM pair_reviews) {JOIN_SOURCE_RECORDS}"
)
_AUTHOR_SIM = similarity("authors", "book_author")
_TITLE_KEY_SIM = similarity(key("title"), key("book_title"))

TITLE_KEYS = sql.union_all(
    f"""SELECT '{source}' AS source, id, {key(title_col)} AS key_alnum, {sql.lower_trim(title_col)} AS key_lower_trim,
               {sql.no_punct(title_col)} AS key_no_punct FROM {source}_books"""
    for source, title_col in _TITLE_COLUMN_BY_SOURCE.items()
)

TITLE_KEY_YIELD = sql.union_all(
    f"""
    SELECT '{kind}' AS key_kind, coalesce(sum(n), 0)::BIGINT AS n_pairs, coalesce(sum(n1), 0)::BIGINT AS l1_rows,
           coalesce(sum(n2), 0)::BIGINT AS l2_rows, coalesce(max(n), 0) AS largest_group,
           (SELECT count(*) FROM l1_books WHERE title IS NULL)
           * (SELECT count(*) FROM l2_books WHERE book_title IS NULL) AS null_pairs
    FROM (SELECT count(*) AS n, count(DISTINCT b.id) AS n1, count(DISTINCT e.id) AS n2
          FROM l1_books b JOIN l2_books e ON {normalize("title")} = {normalize("book_title")} GROUP BY {normalize("title")})"""
    for kind, normalize in {
        "raw": str,
        "lower_trim": sql.lower_trim,
        "no_punct": sql.no_punct,
        "alnum": key,
    }.items()
)

THRESHOLD_SWEEP = f"""
WITH pairs AS (
    SELECT l1_id, l2_id, sim, {AUTHOR_VERIFIED} AS verified
    FROM ({sql.similar_pairs("l1_books", key("title"), "l2_books", key("book_title"), 0.8)}) {JOIN_SOURCE_RECORDS})
SELECT threshold_pct, count(sim) AS n_pairs, count(DISTINCT l1_id) AS l1_rows, count(DISTINCT l2_id) AS l2_rows,
       count(*) FILTER (verified) AS author_pairs
FROM (VALUES (80), (85), (90), (95)) levels(threshold_pct) LEFT JOIN pairs ON sim > threshold_pct / 100
GROUP BY threshold_pct"""

LINKAGE_FUNNEL = f"""
WITH pairs AS (
    SELECT l1_id, l2_id, stage = 'fuzzy' AS fuzzy, authors_match, {CONTAINS_AUTHOR} AS contained,
           {_AUTHOR_SIM} > 0.9 AS alike, isbn IN (SELECT isbn FROM l2_ratings) AS rated
    FROM ({CASCADE_PAIRS}) {JOIN_SOURCE_RECORDS})
SELECT count(*) FILTER (NOT fuzzy) AS exact_pairs, count(*) FILTER (fuzzy) AS fuzzy_pairs,
       count(*) FILTER (fuzzy AND contained) AS author_contained, count(*) FILTER (fuzzy AND alike) AS author_similar,
       count(*) FILTER (fuzzy AND alike AND NOT contained) AS similar_not_contained,
       count(*) FILTER (authors_match) AS verified_pairs, count(*) FILTER (authors_match AND rated) AS verified_rated,
       (SELECT count(*) FROM l1_books) - count(DISTINCT l1_id) AS l1_only,
       (SELECT count(*) FROM l2_books) - count(DISTINCT l2_id) AS l2_only
FROM pairs"""

LOST_RECORDS = f"""
WITH pairs AS (FROM ({CASCADE_PAIRS}) {JOIN_SOURCE_RECORDS})
SELECT 'l1' AS source, l1_id AS id, title, count(*) AS n_pairs, max(sim) AS best_sim, 0::BIGINT AS n_ratings
FROM pairs GROUP BY l1_id, title HAVING count(authors_match) = 0
UNION ALL
SELECT 'l2', l2_id, book_title, count(*), max(sim), (SELECT count(*) FROM l2_ratings r WHERE r.isbn = pairs.isbn)
FROM pairs GROUP BY l2_id, book_title, isbn HAVING count(authors_match) = 0"""

AUTHOR_RULE_DISAGREEMENTS = f"""
SELECT l1_id, l2_id, title, book_title, isbn, authors, book_author, {_AUTHOR_SIM} AS author_sim
FROM ({CASCADE_PAIRS}) {JOIN_SOURCE_RECORDS} WHERE stage = 'fuzzy' AND author_sim > 0.9 AND NOT {CONTAINS_AUTHOR}"""

PAIR_SCORES = f"""
SELECT l1_id, l2_id, {similarity("title", "book_title")} AS title_sim, {_TITLE_KEY_SIM} AS title_key_sim,
       {_AUTHOR_SIM} AS author_sim, {similarity(key("authors"), key("book_author"))} AS author_key_sim,
       {CONTAINS_AUTHOR} AS contained
FROM {_REVIEWED_PAIRS}"""


def _soundex(text: str) -> str:
    letters = f"upper(regexp_replace(regexp_extract({text}, '(?s)[A-Za-z].*'), '[^A-Za-z]', 'A', 'g'))"
    # Map each letter to its Soundex digit. H and W are dropped, and 0 marks letters that only act as separators.
    digits = f"translate({letters}, 'ABCDEFGIJKLMNOPQRSTUVXYZHW', '012301202245501262301202')"
    codes = f"string_split(if({letters}[1] IN ('H', 'W'), '0', '') || {digits}, '')"
    suffix_digits = f"list_filter({codes}, lambda digit, i: i > 1 AND digit != '0' AND digit != {codes}[i - 1])"
    return f"if({letters} = '', '', rpad({letters}[1] || coalesce(array_to_string({suffix_digits}, ''), ''), 4, '0'))"


SOUNDEX_AGREEMENT = f"""
SELECT *, CASE WHEN l1_code || l2_code IS NOT NULL
               THEN len(list_filter([1, 2, 3, 4], lambda i: l1_code != '' AND l1_code[i] = l2_code[i]))::INT
               END AS agreement
FROM (SELECT l1_id, l2_id, {_soundex("authors")} AS l1_code, {_soundex("book_author")} AS l2_code
      FROM {_REVIEWED_PAIRS})"""

RULE_QUALITY = sql.union_all(
    f"""
    SELECT '{rule}' AS rule, count(*) FILTER (accepted AND same_book) AS true_pos,
           count(*) FILTER (accepted AND NOT same_book) AS false_pos,
           count(*) FILTER (NOT accepted AND same_book) AS false_neg,
           count(*) FILTER (NOT accepted AND NOT same_book) AS true_neg,
           true_pos / nullif(true_pos + false_pos, 0) AS precision, true_pos / nullif(true_pos + false_neg, 0) AS recall
    FROM (SELECT same_book, coalesce({predicate}, false) AS accepted FROM pair_reviews {JOIN_SOURCE_RECORDS})"""
    for rule, predicate in {
        "exact": f"{TITLE_KEYS_EQUAL} AND {CONTAINS_AUTHOR}",
        "similar_title": f"{_TITLE_KEY_SIM} > 0.9",
        "similar_title_and_author": f"{_TITLE_KEY_SIM} > 0.9 AND {AUTHOR_VERIFIED}",
    }.items()
)

MATCHED_FLAGS = sql.union_all(
    f"""SELECT '{source}' AS source, id, EXISTS (FROM pair_reviews WHERE same_book AND {source}_id = id) AS matched
        FROM {source}_books"""
    for source in _TITLE_COLUMN_BY_SOURCE
)
