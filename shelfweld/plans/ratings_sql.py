"""DuckDB reference queries for the rating jobs."""

from shelfweld.plans import sql_fragments as sql
from shelfweld.plans.linking_sql import CASCADE_PAIRS
from shelfweld.plans.sql_fragments import NUMERIC_RATING

RATING_AVERAGES = (
    f"SELECT isbn, avg({NUMERIC_RATING}) AS avg_rating FROM l2_ratings GROUP BY isbn"
)

EDITION_AVERAGES = f"""
SELECT id, isbn, book_title, (SELECT avg({NUMERIC_RATING}) FROM l2_ratings r WHERE r.isbn = e.isbn) AS avg_rating
FROM l2_books e"""

RATING_STATS = f"""
SELECT e.isbn, book_title, book_author, count({NUMERIC_RATING}) AS count_rating, avg({NUMERIC_RATING}) AS avg_rating
FROM l2_books e LEFT JOIN l2_ratings r ON e.isbn = r.isbn GROUP BY ALL"""

POOLED_RATINGS = f"""
SELECT l1_id, count(DISTINCT held.isbn) AS n_isbns, count({NUMERIC_RATING}) AS n_ratings, avg({NUMERIC_RATING}) AS avg_rating
FROM (SELECT DISTINCT l1_id, isbn FROM ({CASCADE_PAIRS}) JOIN l2_books ON id = l2_id WHERE authors_match) held
LEFT JOIN l2_ratings r ON held.isbn = r.isbn GROUP BY l1_id"""

RATING_VALUE_CLASSES = f"""
SELECT *, row_number() OVER (ORDER BY value_class, book_rating NULLS LAST) AS position
FROM (SELECT book_rating, if({NUMERIC_RATING} IS NULL, 'non-numeric', 'numeric') AS value_class, count(*) AS n_rows
      FROM l2_ratings GROUP BY book_rating)"""

ORPHAN_RATINGS = (
    "SELECT user_id, isbn, book_rating FROM l2_ratings ANTI JOIN l2_books USING (isbn)"
)


def _normalize_isbn(isbn: str) -> str:
    return f"nullif(ltrim(upper(regexp_replace({isbn}, '[^0-9xX]', '', 'g')), '0'), '')"


RECOVERED_ISBNS = f"""
SELECT o.isbn AS rating_isbn, id AS l2_id, e.isbn AS book_isbn, count(*) AS n_ratings
FROM ({ORPHAN_RATINGS}) o JOIN l2_books e ON {_normalize_isbn("o.isbn")} = {_normalize_isbn("e.isbn")} GROUP BY ALL"""

JOIN_COVERAGE = f"""
SELECT (SELECT count(*) FROM l2_books) AS book_rows,
       (SELECT count(*) FROM l2_ratings) AS rating_rows,
       (SELECT count(*) FROM l2_books JOIN l2_ratings USING (isbn)) AS inner_rows,
       (SELECT count(*) FROM l2_books LEFT JOIN l2_ratings USING (isbn)) AS left_rows,
       (SELECT count(*) FROM l2_books ANTI JOIN l2_ratings USING (isbn)) AS unrated_books,
       (SELECT count(*) FROM ({ORPHAN_RATINGS})) AS orphan_ratings,
       (SELECT count(*) FROM l2_books WHERE isbn NOT IN (SELECT isbn FROM l2_ratings)) AS surely_unrated"""

# Match a single- or double-quoted string, or everything from an unclosed quote to the end of the value.
_QUOTED_ITEMS_EXPR = (
    r"regexp_extract_all(value, '\x27[^\x27]*\x27|\x22[^\x22]*\x22|(?s)[\x22\x27].*')"
)

RATINGS_PER_NAME = f"""
WITH lists AS (SELECT id, avg_rating, 'authors' AS field, authors AS value FROM old_catalog
               UNION ALL SELECT id, avg_rating, 'categories', categories FROM old_catalog),
elements AS (SELECT *, unnest(if({sql.is_list("value")},
                                 [run[2:-2] FOR run IN {_QUOTED_ITEMS_EXPR} IF length(run) > 1 AND run[1] = run[-1]],
                                 [value])) AS element FROM lists),
names AS (SELECT DISTINCT id, field, {sql.strip("element")} AS name,
                 CASE WHEN isfinite(avg_rating) THEN avg_rating END AS rating FROM elements)
SELECT field, name, count(*) AS n_entries, count(rating) AS n_rated, avg(rating) AS mean_rating
FROM names WHERE name NOT IN ('', 'NaN') GROUP BY ALL"""
