"""DuckDB reference query for the first call to ``link_next_batch``."""

from shelfweld.plans.linking_sql import build_best_title_match_sql

FIRST_BATCH_MATCHES = f"""
WITH confirmed AS (FROM pair_reviews WHERE same_book),
unclaimed AS (FROM l1_books ANTI JOIN confirmed ON id = l1_id),
batch AS (FROM l2_books ANTI JOIN confirmed ON id = l2_id ORDER BY book_title NULLS LAST, id LIMIT 5000)
SELECT id AS l2_id, l1_id, sim
FROM batch LEFT JOIN ({build_best_title_match_sql("unclaimed", "batch")}) best ON id = best.l2_id"""
