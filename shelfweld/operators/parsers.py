"""Parsers that extract the six book fields from raw lines that may be malformed CSV.

Every parser takes a DataFrame with a ``line`` column of stripped, non-empty records, preserves its rows and
columns, and adds title, description, authors, publisher, publisheddate and categories. Each is a
projection with no shuffle or Python UDF, so it also works on streaming DataFrames. The regexes are
written to run in time linear in the line length for any input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from shelfweld.functions.cells import (
    extract_groups,
    parse_csv_cells,
    join_cells,
    quoted_field_pattern,
)
from shelfweld.functions.text import (
    UNICODE_FLAGS,
    Text,
    as_column,
    null_to_empty,
    strip,
)
from shelfweld.functions.values import (
    MISSING_MARKER,
    PARTIAL_DATE_PATTERN,
    is_date_or_missing,
    is_list_or_missing,
    is_partial_date,
)
from shelfweld.sources.schemas import BOOK_FIELDS

BOOK_FIELD_COUNT = len(BOOK_FIELDS)

# Matches the authors field and its trailing comma. The shortest match leaves the most input for later fields.
_AUTHORS_PATTERN = rf"(?>\s*+(\[.*?\]|{MISSING_MARKER}|)\s*+,)"
_FIRST_LIST_PATTERN = r"[^\[]*+\[([^\]]*+)\]"
_AFTER_FIRST_LIST_PATTERN = r"(?>.*?\],)"


def fit_width_merge(records: DataFrame, line: str = "line") -> DataFrame:
    """Pad short records with empty strings and merge extra cells into the last field. Adds ``n_cells``."""
    cells_df = records.withColumn("_cells", parse_csv_cells(line)).withColumn(
        "n_cells", array_size("_cells")
    )
    return _with_book_fields(cells_df, _merge_overflow_cells("_cells")).drop("_cells")


def fit_width_truncate(records: DataFrame, line: str = "line") -> DataFrame:
    """Pad short records with nulls and drop extra cells. Adds ``dropped_cells``."""
    n_extra_cells = greatest(array_size("_cells") - BOOK_FIELD_COUNT, lit(0))
    cells_df = records.withColumn("_cells", parse_csv_cells(line)).withColumn(
        "dropped_cells", n_extra_cells
    )
    return _with_book_fields(
        cells_df, _get_array_elements("_cells", BOOK_FIELD_COUNT)
    ).drop("_cells")


def parse_from_right(records: DataFrame, line: str = "line") -> DataFrame:
    """Parse fields from right to left, so extra commas end up in the title instead of shifting the date."""
    cells_df = records.withColumn("_cells", parse_csv_cells(reverse(line)))
    return _with_book_fields(
        cells_df, [reverse(cell) for cell in reversed(_merge_overflow_cells("_cells"))]
    ).drop("_cells")


def extract_by_landmarks(records: DataFrame, line: str = "line") -> DataFrame:
    """Extract three pairs of fields independently, so one malformed pair does not affect the others.

    Authors and categories are the first two bracketed lists, publisher and date lie between ``],`` and ``,[``,
    and title and description precede the comma before a list. Pairs that are not found are null.
    """
    list_start_pattern = r",\s*+\["
    head_pattern = rf'"?+(?!\s*+,)([^",]++)"?+\s*+(?:{list_start_pattern}|,\s*+"([^"]*+)"{list_start_pattern}|,\s*+"?+(.*?)"?{list_start_pattern})'
    temp_cols = {
        "_head": extract_groups(line, head_pattern, 3),
        "_lists": extract_groups(line, _FIRST_LIST_PATTERN * 2, 2),
        "_middle": extract_groups(
            line, _AFTER_FIRST_LIST_PATTERN + r"([^,]*+),(.*?),\[", 2
        ),
    }
    title, quoted_description, unquoted_description = _get_array_elements("_head", 3)
    authors, categories = _get_array_elements("_lists", 2)
    publisher, date = _get_array_elements("_middle", 2)
    description = concat(quoted_description, unquoted_description)
    fields = [
        strip(title),
        strip(description),
        authors,
        strip(publisher),
        strip(date),
        categories,
    ]
    return _with_book_fields(records.withColumns(temp_cols), fields).drop(*temp_cols)


def parse_by_brackets(records: DataFrame, line: str = "line") -> DataFrame:
    """Split lines with exactly six commas on the first five; parse other lines by their brackets and quotes.

    The fallback strips the brackets from lists and returns empty strings for missing fields and invalid dates.
    """
    head = substring_index(line, "[", 1)
    between_lists = regexp_extract(
        line, rf"{UNICODE_FLAGS}\A{_AFTER_FIRST_LIST_PATTERN}(.*?),\[", 1
    )
    temp_cols = {
        "_plain": when(
            regexp_count(line, lit(",")) == BOOK_FIELD_COUNT,
            split(line, ",", BOOK_FIELD_COUNT),
        ),
        "_lists": extract_groups(
            line, f"{_FIRST_LIST_PATTERN}(?:{_FIRST_LIST_PATTERN})?", 2
        ),
        "_quoted": regexp_extract_all(head, lit('"([^"]*+)"')),
        "_head": split(head, ",", 2),
        "_middle": split(between_lists, ",", 3),
    }
    first_quoted, second_quoted = _get_array_elements("_quoted", 2)
    before_comma, after_comma = _get_array_elements("_head", 2)
    authors, categories = _get_array_elements("_lists", 2)
    publisher, date, overflow = _get_array_elements("_middle", 3)
    date_after_empty_publisher = regexp_extract(
        line, UNICODE_FLAGS + r"\],\s*+,\s*+([\d-]++)\s*+,\s*+\[", 1
    )
    date = when(overflow.isNull(), strip(date)).otherwise(date_after_empty_publisher)
    unquoted_title = when(first_quoted.isNull(), before_comma).otherwise(
        replace(before_comma, lit('"'))
    )
    fallback_fields = [
        when(second_quoted.isNotNull(), first_quoted).otherwise(strip(unquoted_title)),
        coalesce(second_quoted, first_quoted, strip(after_comma)),
        authors,
        when(overflow.isNull(), strip(publisher)),
        when(is_partial_date(date), date),
        categories,
    ]
    split_fields = [
        btrim(strip(cell), lit('"'))
        for cell in _get_array_elements("_plain", BOOK_FIELD_COUNT)
    ]
    fields = [
        coalesce(*candidates, lit(""))
        for candidates in zip(split_fields, fallback_fields, strict=True)
    ]
    return _with_book_fields(records.withColumns(temp_cols), fields).drop(*temp_cols)


def parse_loose(records: DataFrame, line: str = "line") -> DataFrame:
    """Split on the earliest five commas such that both list fields hold a list, ``NaN`` or an empty value.

    Quotes are treated as literal characters. Adds ``parsed``; all fields are null if no such split exists.
    """
    blank_pattern = rf"(?:{MISSING_MARKER})?\s*+,"
    # If matching fails at the first possible start of the authors field, only the first blank field can succeed.
    description_pattern = (
        rf"((?>.*?(?=,\s*+(?:\[|{blank_pattern})))|(?>.*?(?=,\s*+{blank_pattern})))"
    )
    pattern = rf"([^,]*+),{description_pattern},{_AUTHORS_PATTERN}([^,]*+),(.*?),"
    groups_df = records.withColumn(
        "_groups", _extract_groups_with_categories(line, pattern, BOOK_FIELD_COUNT)
    )
    flagged_df = groups_df.withColumn("parsed", array_size("_groups") > 0)
    return _with_book_fields(
        flagged_df,
        [strip(group) for group in _get_array_elements("_groups", BOOK_FIELD_COUNT)],
    ).drop("_groups")


def parse_quoted(records: DataFrame, line: str = "line") -> DataFrame:
    """Parse like ``parse_loose``, but require single or double quotes around titles and descriptions that
    contain commas, and validate the date format."""
    return _unpack_parsed_fields(
        _add_quoted_fields(records, line, "_fields"), "_fields"
    )


def realign_by_anchors(records: DataFrame, line: str = "line") -> DataFrame:
    """Realign CSV cells by using the author list and date as anchors and merging the cells around them.

    Adds ``parsed``; all fields are null if either anchor is missing.
    """
    return _unpack_parsed_fields(
        _add_realigned_fields(records, parse_csv_cells(line), "_fields"), "_fields"
    )


def parse_with_fallbacks(records: DataFrame, line: str = "line") -> DataFrame:
    """Use the first parser that succeeds and record its name in ``parse_stage``.

    The stages are ``csv`` (six cells with a plausible date), ``realign``, ``regex`` (``parse_quoted``)
    and ``none``. Lines already parsed by an earlier stage are passed to later stages as null.
    """
    is_valid_csv = (array_size("_cells") == BOOK_FIELD_COUNT) & is_date_or_missing(
        get("_cells", 4)
    )
    staged_df = records.withColumn("_cells", parse_csv_cells(line)).withColumn(
        "_csv", when(is_valid_csv, col("_cells"))
    )
    staged_df = _add_realigned_fields(
        staged_df, when(isnull("_csv"), col("_cells")), "_realign"
    )
    staged_df = _add_quoted_fields(
        staged_df, when(isnull(coalesce("_csv", "_realign")), col(line)), "_regex"
    )
    result_cols = ["_csv", "_realign", "_regex"]
    stage = coalesce(
        *(when(isnotnull(name), name.lstrip("_")) for name in result_cols), lit("none")
    )
    parsed_df = staged_df.withColumns(
        {"parse_stage": stage, "_fields": coalesce(*result_cols)}
    )
    return _with_book_fields(
        parsed_df, _get_array_elements("_fields", BOOK_FIELD_COUNT)
    ).drop("_cells", "_fields", *result_cols)


def _add_quoted_fields(records: DataFrame, line: Text, output_col: str) -> DataFrame:
    """Add the ``parse_quoted`` fields as an array column, which is null if the line does not match."""
    quoted_pattern = (
        "(" + quoted_field_pattern('"') + "|" + quoted_field_pattern("'") + r")\s*+"
    )
    pattern = (
        rf"(?:{quoted_pattern}|([^,]++)),\s*+(?:{quoted_pattern}|([^,\[]*+)),"
        rf"{_AUTHORS_PATTERN}(.*?),\s*+({PARTIAL_DATE_PATTERN}|{MISSING_MARKER}|)\s*+,"
    )

    def get_field_value(quoted: Column, unquoted: Column) -> Column:
        length = F.length(quoted)
        return when(length == 0, strip(unquoted)).when(
            length > 2, substr(quoted, lit(2), length - 2)
        )

    groups = _get_array_elements("_groups", BOOK_FIELD_COUNT + 2)
    fields = array(
        get_field_value(*groups[0:2]),
        get_field_value(*groups[2:4]),
        *(strip(group) for group in groups[4:]),
    )
    groups_df = records.withColumn(
        "_groups", _extract_groups_with_categories(line, pattern, len(groups))
    )
    return groups_df.withColumn(
        output_col, when(array_size("_groups") > 0, fields)
    ).drop("_groups")


def _add_realigned_fields(
    records: DataFrame, cells: Column, output_col: str
) -> DataFrame:
    """Add the ``realign_by_anchors`` fields as an array column, which is null if an anchor is missing."""

    def find_positions(start: Column, predicate) -> Column:
        return transform(
            "_row",
            lambda cell, index: when((index >= start) & predicate(cell), index + 1),
        )

    def merge_cells(start: Column | int, stop: Column) -> Column:
        return nullif(strip(join_cells("_row", start, stop)), lit(""))

    authors_pos = col("_authors_at")
    date_pos = col("_date_at")
    categories_end = coalesce(
        array_max(find_positions(date_pos, is_list_or_missing)), date_pos + 1
    )
    fields = array(
        get("_row", 0),
        merge_cells(1, authors_pos - 1),
        element_at("_row", authors_pos),
        merge_cells(authors_pos, date_pos - 1),
        element_at("_row", date_pos),
        merge_cells(date_pos, categories_end),
    )
    return (
        records.withColumn("_row", cells)
        .withColumn(
            "_authors_at", array_min(find_positions(lit(1), is_list_or_missing))
        )
        .withColumn(
            "_date_at", array_min(find_positions(authors_pos, is_date_or_missing))
        )
        .withColumn(output_col, when(date_pos.isNotNull(), fields))
        .drop("_row", "_authors_at", "_date_at")
    )


def _extract_groups_with_categories(
    line: Text, prefix_pattern: str, n_groups: int
) -> Column:
    """Run ``extract_groups`` for the five leading fields and the trailing categories field.

    The line's last character determines whether that field is a list or a missing value. Checking it first
    avoids scanning to the end of the line from every bracket.
    """
    list_match = extract_groups(line, prefix_pattern + r"\s*+(\[.*+)", n_groups)
    missing_value_match = extract_groups(
        line, prefix_pattern + rf"\s*+({MISSING_MARKER}|)\z", n_groups
    )
    return when(as_column(line).endswith("]"), list_match).otherwise(
        missing_value_match
    )


def _merge_overflow_cells(cells_col: str) -> list[Column]:
    leading_cells = [
        null_to_empty(cell)
        for cell in _get_array_elements(cells_col, BOOK_FIELD_COUNT - 1)
    ]
    return [
        *leading_cells,
        join_cells(cells_col, BOOK_FIELD_COUNT - 1, array_size(cells_col)),
    ]


def _get_array_elements(array_col: str, count: int) -> list[Column]:
    return [get(array_col, index) for index in range(count)]


def _with_book_fields(df: DataFrame, fields: list[Column]) -> DataFrame:
    return df.withColumns(dict(zip(BOOK_FIELDS, fields, strict=True)))


def _unpack_parsed_fields(df: DataFrame, array_col: str) -> DataFrame:
    return _with_book_fields(
        df.withColumn("parsed", isnotnull(array_col)),
        _get_array_elements(array_col, BOOK_FIELD_COUNT),
    ).drop(array_col)
