"""DuckDB reference queries for the catalog jobs. The ``id`` column, an arbitrary surrogate key, is omitted."""

from shelfweld.plans import sql_fragments as sql
from shelfweld.plans.linking_sql import (
    CASCADE_PAIRS,
    LINKED_CLUSTERS,
    build_cascade_sql,
)
from shelfweld.plans.loading_sql import LOADED_BOOKS, LOADED_EDITIONS, LOADED_RATINGS
from shelfweld.plans.sql_fragments import FIELD_LIST, FIELDS, NUMERIC_RATING


def build_fused_catalog_sql(
    pairs: str,
    books: str = "l1_books",
    editions: str = "l2_books",
    ratings: str = "l2_ratings",
) -> str:
    return f"""
    WITH pairs AS MATERIALIZED ({pairs}),
    averages AS (SELECT isbn, avg({NUMERIC_RATING}) AS avg_rating FROM {ratings} GROUP BY isbn)
    SELECT 'linked' AS branch, l1_id, l2_id, isbn, book_title AS title, description, authors, publisher, publisheddate,
           categories, avg_rating
    FROM pairs JOIN {books} b ON b.id = l1_id JOIN {editions} e ON e.id = l2_id LEFT JOIN averages USING (isbn)
    WHERE authors_match
    UNION ALL BY NAME
    SELECT 'l1_only' AS branch, id AS l1_id, {FIELD_LIST} FROM {books} ANTI JOIN pairs ON id = l1_id
    UNION ALL BY NAME
    SELECT 'l2_only' AS branch, id AS l2_id, isbn, book_title AS title, book_author AS authors, avg_rating
    FROM {editions} LEFT JOIN averages USING (isbn) ANTI JOIN pairs ON id = l2_id
    UNION ALL BY NAME
    SELECT 'ratings_only' AS branch, isbn, avg_rating FROM averages ANTI JOIN {editions} USING (isbn)"""


MATCH_TABLE = f"""
SELECT b.id AS l1_id, e.id AS l2_id, sim, authors_match, CASE WHEN stage IS NOT NULL THEN correct END AS l1_correct,
       {", ".join(f"{field} AS l1_{field}" for field in FIELDS)},
       isbn AS l2_isbn, book_title AS l2_book_title, book_author AS l2_book_author,
       CASE WHEN stage IS NOT NULL THEN {sql.key("authors")} END AS l1_author_clean,
       CASE WHEN stage IS NOT NULL THEN {sql.key("book_author")} END AS l2_author_clean
FROM ({CASCADE_PAIRS}) p FULL JOIN l1_books b ON b.id = p.l1_id FULL JOIN l2_books e ON e.id = p.l2_id"""

FUSED_CATALOG = build_fused_catalog_sql(CASCADE_PAIRS)

LOSSLESS_CATALOG = build_fused_catalog_sql(
    f"FROM ({CASCADE_PAIRS}) WHERE authors_match"
)

CATALOG_OF_RAW_FILES = f"""
WITH books AS MATERIALIZED ({LOADED_BOOKS}), editions AS MATERIALIZED ({LOADED_EDITIONS}), ratings AS ({LOADED_RATINGS})
FROM ({build_fused_catalog_sql(build_cascade_sql("books", "editions"), "books", "editions", "ratings")})"""

TOP_RATED_BOOKS = f"""
SELECT (row_number() OVER (ORDER BY avg_rating DESC, l2_id, l1_id))::INT AS position, * EXCLUDE (branch)
FROM ({FUSED_CATALOG}) WHERE branch = 'linked' AND avg_rating IS NOT NULL QUALIFY position <= 100"""

BRANCH_QUALITY = f"""
SELECT branch, count(*) AS n_rows, count(avg_rating) AS n_rated, avg(avg_rating) AS mean_rating,
       sum(missing)::BIGINT AS missing_cells, count(*) FILTER (missing = 0) AS complete_rows
FROM (SELECT *, 8 - len(list_filter([isbn, {FIELD_LIST}, avg_rating::VARCHAR], lambda text: text != '')) AS missing
      FROM ({FUSED_CATALOG}))
GROUP BY branch"""


def _most_frequent_value(column: str) -> str:
    return f"""(SELECT {column} FROM members m WHERE m.work = w.work AND {column} NOT IN ('', 'NaN')
                GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


CONSOLIDATED_WORKS = f"""
WITH members AS MATERIALIZED (
    SELECT {{source: root_source, id: root_id}} AS work, source, isbn, book_title, book_author, {FIELD_LIST}
    FROM ({LINKED_CLUSTERS})
    JOIN (SELECT 'l1' AS source, * FROM l1_books UNION ALL BY NAME SELECT 'l2' AS source, * FROM l2_books)
    USING (source, id)),
sizes AS (SELECT work, count(*) FILTER (source = 'l1') AS n_l1, count(*) FILTER (source = 'l2') AS n_l2,
                 count(DISTINCT nullif(isbn, '')) AS n_isbns FROM members GROUP BY work),
rated AS (SELECT work, count({NUMERIC_RATING}) AS n_ratings, avg({NUMERIC_RATING}) AS avg_rating
          FROM (SELECT DISTINCT work, isbn FROM members WHERE isbn != '') JOIN l2_ratings USING (isbn) GROUP BY work)
SELECT w.work.source AS root_source, w.work.id AS root_id, n_l1, n_l2,
       coalesce({_most_frequent_value("book_title")}, {_most_frequent_value("title")}) AS title, {_most_frequent_value("description")} AS description,
       coalesce({_most_frequent_value("authors")}, {_most_frequent_value("book_author")}) AS authors,
       {", ".join(f"{_most_frequent_value(field)} AS {field}" for field in FIELDS[3:])},
       n_isbns, coalesce(n_ratings, 0) AS n_ratings, avg_rating
FROM sizes w LEFT JOIN rated USING (work)"""
