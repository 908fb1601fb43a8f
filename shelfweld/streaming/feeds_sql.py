"""DuckDB SQL that computes the final results of the streaming jobs in a single batch."""

from shelfweld.plans.cleaning_sql import REPAIRED_LINES, REVIEWED_LINES
from shelfweld.plans.linking_sql import BEST_FUZZY_MATCHES
from shelfweld.plans.sql_fragments import NUMERIC_RATING

_DISTINCT_EVENTS = f"(SELECT DISTINCT *, {NUMERIC_RATING} AS rating FROM rating_feed)"

FEED_AVERAGES = f"""
SELECT isbn, count(*) AS n_events, count(rating) AS n_ratings, avg(rating) AS avg_rating FROM {_DISTINCT_EVENTS} GROUP BY isbn"""

DAILY_RATING_QUALITY = f"""
SELECT rated_at::DATE AS rating_day, count(*) AS n_events, count(*) FILTER (rating IS NULL) AS n_unusable,
       count(*) FILTER (NOT known) AS n_orphans, avg(rating) AS avg_rating
FROM (SELECT *, EXISTS (FROM l2_books e WHERE e.isbn = f.isbn) AS known FROM {_DISTINCT_EVENTS} f) GROUP BY rating_day"""

REPAIR_COUNTS = f"""
SELECT parse_stage, correct, count(*) AS n_records, count(*) FILTER (swapped) AS n_swapped
FROM ({REPAIRED_LINES}) JOIN ({REVIEWED_LINES}) USING (line_no) GROUP BY parse_stage, correct"""

EDITION_LINKS = f"SELECT id AS l2_id, l1_id, sim FROM l2_books LEFT JOIN ({BEST_FUZZY_MATCHES}) best ON id = best.l2_id"
