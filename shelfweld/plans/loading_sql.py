"""DuckDB SQL equivalents of the loading jobs."""

from shelfweld.plans import sql_fragments as sql
from shelfweld.plans.cleaning_sql import RECORDS, REVIEWED_LINES


def _select_cells_by_position(*names: str) -> str:
    return ", ".join(
        f"nullif(cells[{position}], '') AS {name}"
        for position, name in enumerate(names, 1)
    )


def _parse_lines(table: str) -> str:
    is_header = "line_no = min(line_no) OVER (PARTITION BY file_name)"
    return f"(SELECT *, {sql.split_cells('line')} AS cells, {is_header} AS is_header FROM {table})"


def _select_valid_records(table: str) -> str:
    return f"""(SELECT * FROM {_parse_lines(table)} WHERE NOT is_header
                QUALIFY bool_and(len(cells) = 3) OVER (PARTITION BY file_name))"""


LOADED_BOOKS = f"""
SELECT line_no AS id, correct, {_select_cells_by_position(*sql.FIELDS)}
FROM {RECORDS} JOIN ({REVIEWED_LINES}) USING (line_no) WHERE len(cells) = 6"""

LOADED_EDITIONS = f"""
SELECT line_no AS id, {_select_cells_by_position("isbn", "book_title", "book_author")} FROM {_select_valid_records("l2_book_lines")}"""

LOADED_RATINGS = f"""
SELECT line_no, file_name, {_select_cells_by_position("user_id", "isbn", "book_rating")} FROM {_select_valid_records("l2_rating_lines")}"""

INFERRED_TYPES = sql.union_all(
    rf"""
    WITH cell AS (
        SELECT file_name, is_header, generate_subscripts(cells, 1)::INT AS position, unnest(cells) AS text
        FROM {_parse_lines(table)})
    SELECT '{source}' AS source, h.file_name, h.position, h.text AS column_name, count(c.text) AS n_filled,
           CASE WHEN h.text = 'ISBN' THEN 'text'
                WHEN count(c.text) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(c.text, '-?[0-9]{{1,18}}')) THEN 'integer'
                WHEN bool_and(regexp_full_match(c.text, '-?[0-9]{{1,18}}(\.[0-9]+)?')) THEN 'decimal'
                ELSE 'text' END AS inferred_type
    FROM (FROM cell WHERE is_header) h
    LEFT JOIN (FROM cell WHERE NOT is_header AND text != '') c USING (file_name, position)
    GROUP BY h.file_name, h.position, h.text"""
    for source, table in {
        "books": "l2_book_lines",
        "ratings": "l2_rating_lines",
    }.items()
)

ALL_BOOKS = "SELECT * FROM l1_books"
