"""DuckDB reference queries for the exact profiling jobs."""

from shelfweld.plans import sql_fragments as sql
from shelfweld.plans.catalog_sql import FUSED_CATALOG
from shelfweld.plans.sql_fragments import FIELDS

_TEXT_COLUMNS = ("isbn", *FIELDS)
_CATALOG_ENTRIES = f"""(
SELECT {", ".join(f"nullif({column}, '') AS {column}" for column in _TEXT_COLUMNS)},
       CASE WHEN isfinite(avg_rating) THEN avg_rating END AS avg_rating
FROM old_catalog)"""
_SOURCE_COLUMNS = {
    "l1_books": {
        "id": "bigint",
        "correct": "boolean",
        **dict.fromkeys(FIELDS, "string"),
    },
    "l2_books": {
        "id": "bigint",
        "isbn": "string",
        "book_title": "string",
        "book_author": "string",
    },
    "l2_ratings": {"user_id": "string", "isbn": "string", "book_rating": "string"},
}

CATALOG_PROFILE = f"""
SELECT count(*) AS n_rows, 8 AS n_columns, coalesce(sum(missing), 0)::BIGINT AS missing_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {_CATALOG_ENTRIES})) AS duplicate_rows,
       count(*) FILTER (missing = 0) AS complete_rows, 100 * complete_rows / nullif(count(*), 0) AS complete_pct
FROM (SELECT 8 - list_count([{", ".join(_TEXT_COLUMNS)}, avg_rating::VARCHAR]) AS missing FROM {_CATALOG_ENTRIES})"""

COLUMN_PROFILES = sql.union_all(
    f"""
    SELECT '{column}' AS column_name, count(*) - count(value) AS n_missing, count(DISTINCT value) AS n_distinct,
           count(*) FILTER (measure = 0) AS n_zeros, min(measure) AS min_value, max(measure) AS max_value,
           avg(measure) AS mean_value, stddev_samp(measure) AS std_dev, quantile_cont(measure, 0.25) AS q25,
           quantile_cont(measure, 0.5) AS q50, quantile_cont(measure, 0.75) AS q75
    FROM (SELECT {column} AS value, {measure}::DOUBLE AS measure FROM {_CATALOG_ENTRIES})"""
    for column, measure in {
        **{name: f"length({name})" for name in _TEXT_COLUMNS},
        "avg_rating": "avg_rating",
    }.items()
)

FREQUENT_VALUES = sql.union_all(
    f"""
    SELECT '{column}' AS column_name, (row_number() OVER (ORDER BY count(*) DESC, {column}))::INT AS position,
           {column} AS value, count(*) AS n_rows, count(*) / (SELECT count(*) FROM old_catalog) AS share
    FROM old_catalog WHERE {column} != '' GROUP BY {column} QUALIFY position <= 10"""
    for column in _TEXT_COLUMNS
)

RATING_HISTOGRAM = """
WITH rating AS (
    SELECT avg_rating AS v, min(v) OVER () AS lo, max(v) OVER () AS hi FROM old_catalog WHERE isfinite(avg_rating)),
bins AS (SELECT unnest(range(if(lo = hi, 1, 50)))::INT AS bin, lo, hi FROM (SELECT DISTINCT lo, hi FROM rating)),
counts AS (SELECT if(lo = hi, 0, least(floor(50 * (v - lo) / (hi - lo)), 49)) AS bin, count(*) AS n
           FROM rating GROUP BY ALL)
SELECT bins.bin, lo + bins.bin * (hi - lo) / 50 AS lower_edge, lo + (bins.bin + 1) * (hi - lo) / 50 AS upper_edge,
       coalesce(n, 0) AS n_rows
FROM bins LEFT JOIN counts ON bins.bin = counts.bin"""

SOURCE_COMPLETENESS = sql.union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
           count({column}) AS n_non_null, count(*) FILTER ({column}::VARCHAR = '') AS n_empty,
           count(*) FILTER ({column}::VARCHAR = 'NaN') AS n_nan_text,
           100 * (SELECT count(*) FROM {table} WHERE COLUMNS(*) IS NOT NULL) / nullif(count(*), 0) AS complete_pct
    FROM {table}"""
    for table, columns in _SOURCE_COLUMNS.items()
    for column, data_type in columns.items()
)

CELL_KIND_COUNTS = sql.union_all(f"""
    SELECT '{field}' AS column_name, count({field}) AS n_values, count(*) FILTER ({sql.is_list(field)}) AS n_lists,
           count(*) FILTER {sql.is_name(field)} AS n_names,
           count(*) FILTER (length({sql.strip(field)}) >= 30) AS n_prose
    FROM l1_books""" for field in FIELDS)

FORMAT_PATTERNS = sql.union_all(
    f"""SELECT '{column}' AS column_name, '{mask}' AS mask, {pattern} AS pattern, count(*) AS n_rows
        FROM l1_books GROUP BY ALL"""
    for column in ("publisheddate", "publisher")
    for mask, pattern in {
        "digits": f"regexp_replace({column}, '[0-9]', 'x', 'g')",
        "shape": sql.shape(column),
    }.items()
)

DUPLICATE_TITLES = """
SELECT title, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, title NULLS LAST) AS position
FROM l1_books GROUP BY title HAVING n_rows >= 2"""

PUBLISHED_PROFILE = f"""
WITH old_catalog AS MATERIALIZED (SELECT * REPLACE (round(avg_rating, 12) AS avg_rating) FROM ({FUSED_CATALOG}))
SELECT c.*, n_rows // 2 AS first_half_rows, n_rows - n_rows // 2 AS second_half_rows,
       duplicate_rows, complete_rows, complete_pct
FROM ({COLUMN_PROFILES}) c, ({CATALOG_PROFILE})"""

_WORDS_EXPR = f"""[regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')
              FOR piece IN regexp_split_to_array(lower(value), '{sql.SPACE_PATTERN}')]"""

TOKEN_COUNTS = f"""
WITH cells AS (UNPIVOT (SELECT {", ".join(_TEXT_COLUMNS)} FROM old_catalog) ON COLUMNS(*) INTO NAME column_name VALUE value),
tokens AS (SELECT column_name, 'character' AS kind, unnest(regexp_extract_all(value, '(?s).')) AS token FROM cells
           UNION ALL SELECT column_name, 'word', unnest({_WORDS_EXPR}) FROM cells)
SELECT column_name, kind, token, count(*) AS n_occurrences,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name, kind) AS share
FROM tokens WHERE token != '' GROUP BY column_name, kind, token"""
