"""DuckDB SQL equivalents of the table jobs."""

from shelfweld.plans import sql_fragments as sql
from shelfweld.plans.sql_fragments import FIELD_LIST, FIELDS

_TEXT_COLUMNS = ("isbn", *FIELDS)

UNIONED_SOURCES = f"""
SELECT 'l1' AS source, id AS source_id, NULL::VARCHAR AS isbn, {FIELD_LIST} FROM l1_books
UNION ALL BY NAME
SELECT 'l2' AS source, id AS source_id, isbn, book_title AS title, book_author AS authors FROM l2_books"""

SUSPECT_BOOKS = """
SELECT id, correct, title, authors FROM l1_books
WHERE NOT correct OR title IS NULL OR regexp_full_match(title, '[0-9]+') OR regexp_matches(title, '&[#A-Za-z]')"""

COMPLETE_ENTRIES = f"""
SELECT * FROM old_catalog WHERE isfinite(avg_rating) AND {" AND ".join(f"{text} != ''" for text in _TEXT_COLUMNS)}"""

SWAPPED_DATES = (
    f"SELECT id, swapped, publisheddate, categories FROM ({sql.swap_dates('l1_books')})"
)

LIST_TEXTS = sql.union_all(rf"""
    SELECT id, '{field}' AS field, {sql.is_list(field)} AS is_list,
           regexp_extract_all({field}, '(?s)\[(.*?)\]', 1)[1] AS contents, {sql.commas_to_semicolons(field)} AS rewritten
    FROM l1_books""" for field in ("authors", "categories"))

DATE_CHECKS = f"""
SELECT id, {sql.is_date("publisheddate")} AS strict_ok,
       coalesce(regexp_full_match({sql.strip("publisheddate")}, '{sql.DATE_PATTERN}|NaN|'), false) AS lenient_ok,
       coalesce(regexp_extract_all(publisheddate, '{sql.YEAR_PATTERN}')[1],
                regexp_extract_all(categories, '{sql.YEAR_PATTERN}')[1], '') AS first_year
FROM l1_books"""

CONSTRAINT_VIOLATIONS = """
SELECT 'isbn_primary_key' AS rule, isbn AS bad_value, count(*) AS n_rows FROM l2_books
GROUP BY isbn HAVING isbn IS NULL OR count(*) > 1
UNION ALL SELECT 'l1_foreign_key', l1_id::VARCHAR, count(*) FROM pair_reviews ANTI JOIN l1_books ON id = l1_id
          WHERE l1_id IS NOT NULL GROUP BY l1_id
UNION ALL SELECT 'l2_foreign_key', l2_id::VARCHAR, count(*) FROM pair_reviews ANTI JOIN l2_books ON id = l2_id
          WHERE l2_id IS NOT NULL GROUP BY l2_id
UNION ALL SELECT 'book_isbn_length', isbn, count(*) FROM l2_books WHERE length(isbn) > 13 GROUP BY isbn
UNION ALL SELECT 'rating_isbn_length', isbn, count(*) FROM l2_ratings WHERE length(isbn) > 13 GROUP BY isbn"""

NUMBERED_RATINGS = """
SELECT row_number() OVER (ORDER BY isbn NULLS LAST, user_id NULLS LAST, book_rating NULLS LAST) AS id, *
FROM l2_ratings"""

SORTED_CATALOG = """
SELECT row_number() OVER (ORDER BY avg_rating DESC NULLS FIRST, title NULLS LAST, id) AS position, id, title, avg_rating
FROM old_catalog"""

BOOK_PAGE = """
SELECT row_number() OVER (ORDER BY id) - 1 AS position, * FROM l1_books QUALIFY position >= 100 AND position < 150"""

CATALOG_HALVES = f"""
SELECT id, if(row_number() OVER (ORDER BY id) <= count(*) OVER () // 2, 1, 2) AS half,
       {", ".join(f"nullif({text}, '') AS {text}" for text in _TEXT_COLUMNS)}, avg_rating
FROM old_catalog"""

LONGEST_ISBNS = """
SELECT (row_number() OVER (ORDER BY length(isbn) DESC, id))::INT AS position, id, isbn, length(isbn)::INT AS length,
       book_title
FROM l2_books WHERE isbn IS NOT NULL QUALIFY position <= 20"""
