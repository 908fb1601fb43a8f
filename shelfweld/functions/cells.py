"""Column expressions that parse a single physical line (no line breaks) into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    greatest,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from shelfweld.functions.text import UNICODE_FLAGS, Text, as_column


def quoted_body_pattern(quote: str) -> str:
    """Return a regex for the contents of a quoted field, where quotes are escaped by doubling.

    The regex is unrolled and possessive because a repeated alternation overflows the JVM stack on
    fields of a few thousand characters.
    """
    return f"[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+"


def quoted_field_pattern(quote: str) -> str:
    return quote + quoted_body_pattern(quote) + quote


_QUOTED_SECTION_PATTERN = '"(' + quoted_body_pattern('"') + ')"?+'
_CELL_PATTERN = f",((?:{_QUOTED_SECTION_PATTERN})?+[^,]*+)"


def parse_csv_cells(line: Text) -> Column:
    """Parse a CSV record of any width into an array of cells. An empty line yields an empty array.

    A double quote opens a quoted section only at the start of a cell. The section ends at the next
    unescaped quote or at the end of the line, and any trailing text is appended to the cell.
    """
    line = as_column(line)
    raw_cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_PATTERN))
    return (
        when(line.contains('"'), transform(raw_cells, _unquote))
        .when(line == "", array().cast("array<string>"))
        .otherwise(split(line, ","))
    )


def cell_count(line: Text) -> Column:
    """Count the cells that ``parse_csv_cells`` would return, without unquoting them."""
    line = as_column(line)
    return when(line == "", 0).otherwise(
        regexp_count(concat(lit(","), line), lit(_CELL_PATTERN))
    )


def join_cells(cells: Column | str, offset: Column | int, end: Column) -> Column:
    """Concatenate the cells at positions ``offset + 1`` to ``end`` (1-based, inclusive) with commas."""
    return array_join(F.slice(cells, offset + 1, greatest(end - offset, lit(0))), ",")


def extract_groups(line: Text, pattern: str, n_groups: int) -> Column:
    """Match a regex once at the start of the line and return its capture groups as an array.

    The array is empty if there is no match. Unmatched optional groups are empty strings.
    """
    template = "".join(f"\n${group}" for group in range(1, n_groups + 1))
    delimited = regexp_replace(line, rf"{UNICODE_FLAGS}\A(?:{pattern}).*+", template)
    return F.slice(split(delimited, "\n"), 2, n_groups)


def _unquote(cell: Column) -> Column:
    """Unquote a CSV cell, skipping the regex in the common case of plain text enclosed in two quotes."""
    quote = lit('"')
    without_quotes = replace(cell, quote)
    body, suffix = (
        regexp_extract(cell, f"(?s){_QUOTED_SECTION_PATTERN}(.*+)", group)
        for group in (1, 2)
    )
    return (
        when(~cell.startswith(quote), cell)
        .when(cell == concat(quote, without_quotes, quote), without_quotes)
        .otherwise(concat(replace(body, lit('""'), quote), suffix))
    )
