"""Load delivered CSV lines into typed rows and infer the schema of unknown deliveries.

A delivery is a table of ``line_no, file_name, line``; the line with the lowest ``line_no`` in a file is its header.
Files are validated with aggregations, so one huge file parallelizes as well as many small ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    get,
    lit,
    min_by,
    nullif,
    posexplode,
    when,
)

from shelfweld.functions.cells import cell_count, parse_csv_cells
from shelfweld.functions.text import fully_matches
from shelfweld.functions.values import named
from shelfweld.operators.skew import lookup_join
from shelfweld.sources.scratch import materialize

# Ordered from narrowest to widest: each type accepts every value that the previous one accepts.
CELL_TYPES = ("empty", "integer", "decimal", "text")

_INTEGER_PATTERN = "-?[0-9]{1,18}"
_DECIMAL_PATTERN = _INTEGER_PATTERN + r"(?:\.[0-9]++)?"
_FLOAT_PATTERN = r"-?(?:[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|Infinity)|NaN"


def parse_typed_records(
    lines: DataFrame, schema: Mapping[str, str], line: str = "line"
) -> DataFrame:
    """Replace the line column with typed columns, mapped to ``schema`` by position. Empty cells become null."""
    passthrough_cols = [name for name in lines.columns if name != line]
    fields = (
        nullif(get("_cells", index), lit("")).cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(schema.items())
    )
    return lines.withColumn("_cells", parse_csv_cells(line)).select(
        *passthrough_cols, *fields
    )


def split_by_width(
    lines: DataFrame, expected_width: int, line: str = "line"
) -> tuple[DataFrame, DataFrame]:
    """Return the lines with exactly ``expected_width`` cells, and the malformed lines with their ``n_cells``."""
    with_cell_counts = materialize(lines.withColumn("n_cells", cell_count(line)))
    has_expected_width = col("n_cells") == expected_width
    return with_cell_counts.filter(has_expected_width).drop(
        "n_cells"
    ), with_cell_counts.filter(~has_expected_width)


def audit_file_structure(delivery: DataFrame, expected_width: int) -> DataFrame:
    """Return one row per file with ``header_line_no``, ``last_line_no``, ``n_records`` and malformed record stats.

    ``n_bad_lines`` counts the malformed records; ``bad_line_no`` and ``bad_line`` identify the first, if any.
    """
    file_stats = _get_file_stats(delivery)
    malformed_lines = delivery.filter(cell_count("line") != expected_width)
    malformed_stats = (
        malformed_lines.join(
            file_stats.select(col("header_line_no").alias("line_no")), "line_no", "anti"
        )
        .groupBy("file_name")
        .agg(
            count("*").alias("n_bad_lines"),
            F.min("line_no").alias("bad_line_no"),
            min_by("line", "line_no").alias("bad_line"),
        )
    )
    return file_stats.join(malformed_stats, "file_name", "left").fillna(
        0, "n_bad_lines"
    )


def get_accepted_files(audit: DataFrame) -> DataFrame:
    return audit.filter("n_bad_lines = 0").select(
        "file_name", "header_line_no", "last_line_no", "n_records"
    )


def get_rejected_files(audit: DataFrame) -> DataFrame:
    return audit.filter("n_bad_lines > 0").drop("header_line_no", "last_line_no")


def load_files(
    delivery: DataFrame, files: DataFrame, schema: Mapping[str, str]
) -> DataFrame:
    """Load typed records for the files returned by ``get_accepted_files``, keeping ``line_no`` and ``file_name``."""
    lines = lookup_join(
        delivery, files.select("file_name", "header_line_no"), ["file_name"]
    )
    return parse_typed_records(
        lines.filter("line_no > header_line_no").select("line_no", "file_name", "line"),
        schema,
    )


def infer_file_types(
    delivery: DataFrame, text_columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``position``, ``n_filled`` and the narrowest matching type in ``CELL_TYPES`` for each column of each file.

    Columns in ``text_columns`` are always typed as text, which is needed for digit-only identifiers.
    """
    file_stats = materialize(_get_file_stats(delivery))
    header_lines = file_stats.select(col("header_line_no").alias("line_no"))

    def explode_cells(join_type: str, output_col: str) -> DataFrame:
        lines = delivery.join(header_lines, "line_no", join_type)
        return lines.select(
            "file_name", posexplode(parse_csv_cells("line")).alias("index", output_col)
        )

    type_rank = (
        when(fully_matches("cell", _INTEGER_PATTERN), 1)
        .when(fully_matches("cell", _DECIMAL_PATTERN), 2)
        .otherwise(3)
    )
    non_empty_cells = explode_cells("anti", "cell").filter("cell != ''")
    column_stats = non_empty_cells.groupBy("file_name", "index").agg(
        count("*").alias("n_filled"), F.max(type_rank).alias("widest")
    )
    columns_df = (
        explode_cells("semi", "column_name")
        .join(column_stats, ["file_name", "index"], "left")
        .fillna(0)
    )
    widest_type = get(lit(list(CELL_TYPES)), "widest")
    return columns_df.select(
        "file_name",
        (col("index") + 1).alias("position"),
        "column_name",
        "n_filled",
        when(col("column_name").isin(*text_columns), "text")
        .otherwise(widest_type)
        .alias("inferred_type"),
    )


def with_inferred_types(
    df: DataFrame, text_columns: Sequence[str] = (), null_words: Sequence[str] = ()
) -> DataFrame:
    """Cast each column of an all-string DataFrame to bigint or double if all its values parse as that type.

    ``null_words`` lists strings to treat as null, such as ``NA``.
    """
    values = {
        name: when(~named(name).isin(*null_words), named(name)) for name in df.columns
    }
    columns_to_infer = [name for name in df.columns if name not in text_columns]

    def infer_numeric_type(value: Column) -> Column:
        def all_match(pattern: str) -> Column:
            return bool_and(when(value.isNotNull(), fully_matches(value, pattern)))

        has_number = bool_or(value != "NaN")
        return when(all_match(_INTEGER_PATTERN), "bigint").when(
            all_match(_FLOAT_PATTERN) & has_number, "double"
        )

    inferred_types = df.agg(
        array(*(infer_numeric_type(values[name]) for name in columns_to_infer))
    ).first()[0]
    types_by_column = dict(zip(columns_to_infer, inferred_types, strict=True))
    return df.select(
        *(
            value.cast(types_by_column.get(name) or "string").alias(name)
            for name, value in values.items()
        )
    )


def _get_file_stats(delivery: DataFrame) -> DataFrame:
    return delivery.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        F.max("line_no").alias("last_line_no"),
        (count("*") - 1).alias("n_records"),
    )
