"""Validate and repair raw book lines. All transformations are row-level and require no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    posexplode,
    regexp_count,
    substr,
    substring_index,
    try_element_at,
    when,
)

from shelfweld.functions.cells import parse_csv_cells, quoted_field_pattern
from shelfweld.functions.text import (
    Text,
    as_column,
    contains_pattern,
    fully_matches,
    null_to_empty,
    strip,
)
from shelfweld.functions.values import (
    MISSING_MARKER,
    PARTIAL_DATE_PATTERN,
    YEAR_PATTERN,
    first_year,
    is_blank,
    is_list,
    is_name,
    is_partial_date,
    is_prose,
    with_semicolons,
)
from shelfweld.operators.parsers import fit_width_truncate, parse_with_fallbacks
from shelfweld.operators.updates import update_where
from shelfweld.sources.schemas import BOOK_FIELDS, L1_HEADER


def to_records(
    lines: DataFrame, header: str = L1_HEADER, line: str = "line"
) -> DataFrame:
    """Strip each line, then drop blank lines and all occurrences of the header."""
    return lines.withColumn(line, strip(line)).filter(~col(line).isin("", header))


def is_wellformed(line: Text) -> Column:
    """Check whether a stripped line matches the six-field grammar of the book file.

    This differs from CSV validity: a quoted publisher with a comma fails, and an unquoted list with commas passes.
    """
    line = as_column(line)
    quoted_pattern = quoted_field_pattern('"')
    field_patterns = [
        f"{quoted_pattern}|[^,]++",
        f"{quoted_pattern}|[^,]*+",
        r'"\[.*?\]"|\[.*?\]|',
        "[^,]*+",
        f"{PARTIAL_DATE_PATTERN}|",
    ]
    prefix_pattern = "".join(rf"(?:{pattern}),\s*+" for pattern in field_patterns)
    # Choose the last field's pattern from the line's suffix, so the regex never has to scan for that suffix.
    return (
        when(line.endswith("]"), fully_matches(line, prefix_pattern + r"\[.*+"))
        .when(line.endswith(']"'), fully_matches(line, prefix_pattern + r'"\[.*+'))
        .otherwise(fully_matches(line, prefix_pattern))
    )


def review_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add a ``correct`` flag and ``reviewed``, the stripped line prefixed with a 1 (valid) or 0 (invalid) cell."""
    validated = lines.withColumn(line, strip(line)).withColumn(
        "correct", is_wellformed(line)
    )
    return validated.withColumn(
        "reviewed", concat(when(col("correct"), "1,").otherwise("0,"), line)
    )


def explode_cells(records: DataFrame, line: str = "line") -> DataFrame:
    """Explode each line into one row per CSV cell with a 1-based ``position``, dropping the line column."""
    passthrough_cols = [name for name in records.columns if name != line]
    cells = records.select(
        *passthrough_cols, posexplode(parse_csv_cells(line)).alias("position", "cell")
    )
    return cells.withColumn("position", col("position") + 1)


def quote_leading_field(records: DataFrame, line: str = "line") -> DataFrame:
    """Quote the text before the first list if it is unquoted and contains two or more commas.

    Adds ``changed`` and ``repaired``.
    """
    record = col(line)
    prefix = substring_index(line, ",[", 1)
    needs_repair = (
        ~record.startswith('"')
        & record.contains(",[")
        & (regexp_count(prefix, lit(",")) >= 2)
    )
    suffix = substr(line, length(prefix) + 1)
    return _apply_line_repair(
        records, line, needs_repair, concat(lit('"'), strip(prefix), lit('"'), suffix)
    )


def pad_trailing_delimiter(
    records: DataFrame, line: str = "line", ending: str = r"/\d\d"
) -> DataFrame:
    """Append an empty last field to lines ending in a slash-separated date. Adds ``changed`` and ``repaired``."""
    return _apply_line_repair(
        records,
        line,
        contains_pattern(line, rf"(?:{ending})\z"),
        concat(line, lit(",")),
    )


def swap_misplaced_dates(
    df: DataFrame, date_col: str = "publisheddate", other_col: str = "categories"
) -> DataFrame:
    """Swap the two columns where ``date_col`` is blank and ``other_col`` contains a date. Adds ``swapped``."""
    flagged = df.withColumn(
        "swapped", is_blank(date_col) & is_partial_date(strip(other_col))
    )
    return update_where(
        flagged, col("swapped"), {date_col: col(other_col), other_col: col(date_col)}
    )


def repair_records(records: DataFrame, line: str = "line") -> DataFrame:
    """Apply the standard repair: parse with fallbacks, then swap misplaced dates."""
    return swap_misplaced_dates(parse_with_fallbacks(records, line))


def screen_records(
    records: DataFrame, line: str = "line", suspect_ending: str = r"\d\d"
) -> DataFrame:
    """Parse plain CSV records and flag the rest, as a conservative alternative to repair.

    ``status`` is ``digit_end`` for lines ending in digits (a date has shifted into the last field),
    ``too_wide`` for lines with extra cells, and ``kept`` otherwise. Fields are populated only for ``kept``
    records; empty cells and ``NaN`` become null.
    """
    status = (
        when(contains_pattern(line, rf"(?:{suspect_ending})\z"), "digit_end")
        .when(col("dropped_cells") > 0, "too_wide")
        .otherwise("kept")
    )
    is_valid = col("status") == "kept"
    field_exprs = {
        field: when(is_valid & ~col(field).isin("", MISSING_MARKER), col(field))
        for field in BOOK_FIELDS
    }
    screened = (
        fit_width_truncate(records, line)
        .withColumn("status", status)
        .withColumns(field_exprs)
    )
    return swap_misplaced_dates(screened).drop("dropped_cells", "swapped")


def reassign_by_content(df: DataFrame) -> DataFrame:
    """Reassign values to the six book fields using content heuristics rather than position.

    If the record has only one list, it is used as the categories. The date becomes the first year found in
    any field. A title that is blank or long enough to be prose is replaced by a shorter description.
    """
    title = col("title")
    description = col("description")

    def is_title_candidate(cell: Column) -> Column:
        return ~is_list(cell) & ~contains_pattern(cell, YEAR_PATTERN)

    def is_description_candidate(cell: Column) -> Column:
        return (
            is_prose(cell)
            & ~is_list(cell)
            & ~cell.isin(col("_title"), col("_publisher"))
        )

    def pick_longer(acc: Column, cell: Column) -> Column:
        return when(length(acc) >= length(cell), acc).otherwise(cell)

    keep_title = is_title_candidate(title) & (
        length(strip(title)) <= length(strip(description))
    )
    replace_title = (
        (is_blank(title) | is_prose(title))
        & is_title_candidate(description)
        & ~keep_title
    )
    publisher_candidates = F.filter(
        array("publisher", "title", "description", "publisheddate"), is_name
    )
    temp_cols = {
        "_lists": F.filter(array(*BOOK_FIELDS), is_list),
        "_title": when(replace_title, description).otherwise(title),
        "_publisher": null_to_empty(get(publisher_candidates, 0)),
    }
    description_candidates = F.filter(array(*BOOK_FIELDS), is_description_candidate)
    field_exprs = {
        "title": strip("_title"),
        "description": strip(
            coalesce(
                aggregate(
                    description_candidates, lit(None).cast("string"), pick_longer
                ),
                description,
            )
        ),
        "authors": with_semicolons(when(array_size("_lists") > 1, get("_lists", 0))),
        "publisher": strip("_publisher"),
        "publisheddate": first_year(*BOOK_FIELDS),
        "categories": with_semicolons(try_element_at("_lists", lit(-1))),
    }
    return df.withColumns(temp_cols).withColumns(field_exprs).drop(*temp_cols)


def _apply_line_repair(
    records: DataFrame, line: str, needs_repair: Column, repaired: Column
) -> DataFrame:
    flagged = records.withColumn("changed", needs_repair)
    return flagged.withColumn(
        "repaired", when(col("changed"), repaired).otherwise(col(line))
    )
