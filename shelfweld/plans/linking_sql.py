"""DuckDB SQL equivalents of the linking jobs."""

from shelfweld.plans import sql_fragments as sql
from shelfweld.plans.sql_fragments import key

CONTAINS_AUTHOR = sql.contains_author("authors", "book_author")
AUTHOR_VERIFIED = sql.verified("authors", "book_author")
TITLE_KEYS_EQUAL = f"{key('title')} = {key('book_title')}"
JOIN_SOURCE_RECORDS = "JOIN l1_books b ON b.id = l1_id JOIN l2_books e ON e.id = l2_id"


def build_cascade_sql(books: str = "l1_books", editions: str = "l2_books") -> str:
    return f"""
    WITH exact AS (SELECT b.id AS l1_id, e.id AS l2_id
                   FROM {books} b JOIN {editions} e ON {TITLE_KEYS_EQUAL} WHERE {CONTAINS_AUTHOR}),
    other_books AS (FROM {books} WHERE id NOT IN (SELECT l1_id FROM exact)),
    other_editions AS (FROM {editions} WHERE id NOT IN (SELECT l2_id FROM exact))
    SELECT l1_id, l2_id, 'exact' AS stage, 1::DOUBLE AS sim, true AS authors_match FROM exact
    UNION ALL
    SELECT l1_id, l2_id, 'fuzzy', sim, CASE WHEN {AUTHOR_VERIFIED} THEN true END
    FROM ({sql.similar_pairs("other_books", key("title"), "other_editions", key("book_title"))})
    JOIN other_books b ON b.id = l1_id JOIN other_editions e ON e.id = l2_id"""


def build_best_title_match_sql(
    books: str = "l1_books", editions: str = "l2_books"
) -> str:
    return f"""
    SELECT l2_id, l1_id, sim FROM ({sql.similar_pairs(books, "title", editions, "book_title")}) {JOIN_SOURCE_RECORDS}
    WHERE {CONTAINS_AUTHOR}
    QUALIFY row_number() OVER (PARTITION BY l2_id ORDER BY sim DESC, l1_id) = 1"""


CASCADE_PAIRS = build_cascade_sql()

BEST_FUZZY_MATCHES = build_best_title_match_sql()

SIMILAR_TITLE_PAIRS = sql.similar_pairs(
    "l1_books", key("title"), "l2_books", key("book_title")
)

GUARDED_EXACT_PAIRS = f"""
SELECT b.id AS l1_id, e.id AS l2_id, {key("title")} AS title_key, isbn
FROM l1_books b JOIN l2_books e ON {TITLE_KEYS_EQUAL}
WHERE title_key != '' AND {key("book_author")} != '' AND contains(lower(authors), lower(book_author))"""

TWO_FIELD_PAIRS = f"""
SELECT l1_id, l2_id, {sql.similarity("title", "book_title")} AS title_sim,
       {sql.similarity("authors", "book_author")} AS author_sim
FROM ({SIMILAR_TITLE_PAIRS}) {JOIN_SOURCE_RECORDS} WHERE {AUTHOR_VERIFIED}"""

BEST_EXACT_MATCHES = f"""
SELECT e.id AS l2_id, min(b.id) AS l1_id, count(*) AS n_candidates,
       arg_min(title, b.id) AS l1_title, book_title AS l2_title
FROM l1_books b JOIN l2_books e ON {TITLE_KEYS_EQUAL} WHERE {CONTAINS_AUTHOR} GROUP BY e.id, book_title"""

WEAKEST_PREVIEW_PAIRS = f"""
WITH first_books AS (SELECT id, {key("title")} AS l1_key FROM l1_books
                     WHERE l1_key != '' ORDER BY l1_key, id LIMIT 1000),
first_editions AS (SELECT id, {key("book_title")} AS l2_key FROM l2_books
                   WHERE l2_key != '' ORDER BY l2_key, id LIMIT 1000)
SELECT (row_number() OVER (ORDER BY sim, l1_id, l2_id))::INT AS position, l1_id, l2_id, l1_key, l2_key, sim
FROM ({sql.similar_pairs("first_books", "l1_key", "first_editions", "l2_key")})
JOIN first_books b ON b.id = l1_id JOIN first_editions e ON e.id = l2_id
QUALIFY position <= 100"""

NEAR_DUPLICATE_BOOKS = f"""
WITH keyed AS (SELECT id, title, {key("title")} AS title_key, {key("authors")} AS authors_key FROM l1_books)
SELECT a.id AS id_a, b.id AS id_b, {sql.similarity("a.title_key", "b.title_key")} AS sim,
       a.title = b.title AS same_title
FROM keyed a JOIN keyed b USING (authors_key) WHERE authors_key != '' AND a.id < b.id AND sim > 0.9"""

LINKED_CLUSTERS = f"""
WITH RECURSIVE link AS (
    SELECT {{source: 'l1', id: l1_id}} AS a, {{source: 'l2', id: l2_id}} AS b FROM ({CASCADE_PAIRS}) WHERE authors_match
    UNION ALL
    SELECT {{source: 'l2', id: a.id}}, {{source: 'l2', id: b.id}}
    FROM l2_books a JOIN l2_books b USING (isbn) WHERE isbn != ''),
edge AS MATERIALIZED (SELECT a, b FROM link UNION SELECT b, a FROM link),
node AS (SELECT {{source: 'l1', id: id}} AS record FROM l1_books
         UNION ALL SELECT {{source: 'l2', id: id}} FROM l2_books),
reach AS (SELECT record, record AS other FROM node UNION SELECT record, b FROM reach JOIN edge ON other = a)
SELECT record.source AS source, record.id AS id, min(other).source AS root_source, min(other).id AS root_id,
       count(*) AS cluster_size
FROM reach GROUP BY record"""

EXACT_PAIRS = f"""
SELECT b.id AS l1_id, e.id AS l2_id, {key("title")} AS title_key, isbn
FROM l1_books b JOIN l2_books e ON {TITLE_KEYS_EQUAL} WHERE {CONTAINS_AUTHOR}"""

RAW_TITLE_MATCHES = f"""
WITH first_books AS (SELECT e.id, min(b.id) AS l1_id, 1::DOUBLE AS sim
                     FROM l1_books b JOIN l2_books e ON title = book_title WHERE {CONTAINS_AUTHOR} GROUP BY e.id)
SELECT id AS l2_id, l1_id, sim, isbn AS l2_isbn, book_title AS l2_book_title
FROM l2_books LEFT JOIN first_books USING (id)"""
