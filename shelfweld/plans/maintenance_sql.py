"""DuckDB reference queries for the first run of each maintenance job, computed non-incrementally."""

from shelfweld.plans.catalog_sql import FUSED_CATALOG, build_fused_catalog_sql
from shelfweld.plans.linking_sql import CASCADE_PAIRS, build_cascade_sql
from shelfweld.plans.loading_sql import LOADED_EDITIONS, LOADED_RATINGS
from shelfweld.plans.ratings_sql import RATING_AVERAGES
from shelfweld.plans.sql_fragments import FIELD_LIST, NUMERIC_RATING

UPSERTED_EDITIONS = f"""
WITH changes AS (FROM ({LOADED_EDITIONS}) WHERE isbn IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY isbn))
SELECT id AS old_id, isbn, book_title, book_author, 'kept' AS action FROM l2_books ANTI JOIN changes USING (isbn)
UNION ALL SELECT e.id, isbn, c.book_title, c.book_author, 'updated' FROM l2_books e JOIN changes c USING (isbn)
UNION ALL SELECT NULL, isbn, book_title, book_author, 'inserted' FROM changes ANTI JOIN l2_books USING (isbn)"""

MERGED_CATALOG_RATINGS = f"""
SELECT id AS old_id, isbn, title, coalesce(fresh.avg_rating, c.avg_rating) AS avg_rating,
       CASE WHEN id IS NULL THEN 'inserted' WHEN fresh.avg_rating IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM old_catalog c
FULL JOIN (FROM ({RATING_AVERAGES}) WHERE isbn IS NOT NULL AND avg_rating IS NOT NULL) fresh USING (isbn)"""

REFRESHED_AVERAGES = f"""
SELECT isbn, count({NUMERIC_RATING}) AS n_ratings, count({NUMERIC_RATING}) FILTER (late) AS n_added, avg({NUMERIC_RATING}) AS avg_rating
FROM (SELECT isbn, book_rating, false AS late FROM l2_ratings
      UNION ALL SELECT isbn, book_rating, true FROM ({LOADED_RATINGS}))
GROUP BY isbn"""

CHANGED_PAIRS = f"""
WITH editions AS MATERIALIZED (
    SELECT {{origin: 'stored', id: id}} AS id, book_title, book_author FROM l2_books
    UNION ALL SELECT {{origin: 'delivered', id: id}}, book_title, book_author FROM ({LOADED_EDITIONS})),
before AS MATERIALIZED (SELECT 'stored' AS origin, * FROM ({CASCADE_PAIRS})),
after AS MATERIALIZED (SELECT l2_id.origin AS origin, * REPLACE (l2_id.id AS l2_id)
                       FROM ({build_cascade_sql(editions="editions")}))
SELECT l1_id, origin, l2_id, 'added' AS change, stage, sim, authors_match
FROM after ANTI JOIN before USING (l1_id, origin, l2_id)
UNION ALL
SELECT l1_id, origin, l2_id, 'withdrawn', stage, sim, authors_match
FROM before ANTI JOIN after USING (l1_id, origin, l2_id)"""

CATALOG_CHANGES = f"""
WITH editions AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM ({UPSERTED_EDITIONS})),
ratings AS (SELECT isbn, book_rating FROM l2_ratings UNION ALL SELECT isbn, book_rating FROM ({LOADED_RATINGS})),
before AS MATERIALIZED (SELECT *, row(branch, l1_id, l2_id, isbn) AS entry, [{FIELD_LIST}] AS texts
                        FROM ({FUSED_CATALOG})),
after AS MATERIALIZED (
    SELECT f.* REPLACE (old_id AS l2_id), row(branch, l1_id, old_id, f.isbn) AS entry, [{FIELD_LIST}] AS texts
    FROM ({build_fused_catalog_sql(build_cascade_sql(editions="editions"), editions="editions", ratings="ratings")}) f
    LEFT JOIN editions e ON e.id = f.l2_id)
SELECT branch, l1_id, l2_id, isbn, change, {FIELD_LIST}, avg_rating FROM (
    SELECT *, 'added' AS change FROM after ANTI JOIN before USING (entry)
    UNION ALL SELECT *, 'removed' FROM before ANTI JOIN after USING (entry)
    UNION ALL SELECT a.*, if(a.texts IS DISTINCT FROM b.texts OR (a.avg_rating IS NULL) != (b.avg_rating IS NULL)
                             OR abs(a.avg_rating - b.avg_rating) > 1e-9, 'updated', 'kept')
              FROM after a JOIN before b USING (entry))"""
