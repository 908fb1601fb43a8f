"""Jobs that validate and repair the raw L1 file and compare parsing strategies."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from shelfweld.functions.text import shape_mask
from shelfweld.operators import parsers, repair
from shelfweld.operators.joins import TITLE_KEYS, first_matching_key, join_on_key
from shelfweld.operators.profiling import cell_count_histogram, aggregate_by_label
from shelfweld.operators.sizing import repartition_for_parallelism
from shelfweld.plans.inputs import read_records
from shelfweld.session import run_concurrently
from shelfweld.sources.schemas import BOOK_FIELDS
from shelfweld.sources.scratch import materialize
from shelfweld.sources.tables import read_lines, read_table
from shelfweld.sources.text_files import write_csv, write_text_lines
from shelfweld.sources.warehouse import Warehouse


def write_reviewed_lines(reviewed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the lines with their validity flags, in order, to the text output ``reviewed_lines``."""
    with warehouse.table("reviewed_lines").new_commit() as commit_dir:
        write_text_lines(reviewed, "reviewed", "line_no", commit_dir)
    return reviewed


def review_raw_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each raw line against the six-field grammar and write it prefixed with 1 (valid) or 0 (invalid)."""
    reviewed = materialize(
        repair.review_lines(read_lines(spark, data_dir, "l1_lines")).drop("line")
    )
    return write_reviewed_lines(reviewed, Warehouse(spark, output_dir))


def repair_raw_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each record into six fields with a chain of fallback parsers and write the CSV ``repaired_records``.

    The returned DataFrame distinguishes nulls, empty strings and ``NaN``; the CSV writes the first two as empty cells.
    """
    records = repair.repair_records(read_records(spark, data_dir))
    repaired = materialize(
        records.select("line_no", "parse_stage", "swapped", *BOOK_FIELDS)
    )
    with Warehouse(spark, output_dir).table(
        "repaired_records"
    ).new_commit() as commit_dir:
        write_csv(repaired.select(*BOOK_FIELDS), commit_dir)
    return repaired


def quarantine_and_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine suspect lines, parse the rest as CSV and write the cleaned file.

    The output ``screened_lines`` contains ``kept_lines`` (text), ``cleaned_records`` (CSV),
    ``quarantine`` (rejected lines with reasons) and ``row_counts`` (before and after filtering).
    """
    screened = materialize(repair.screen_records(read_records(spark, data_dir)))
    valid_records = screened.filter("status = 'kept'")
    quarantine = screened.filter("status != 'kept'").selectExpr(
        "line_no", "status AS reason", "line"
    )
    row_counts = screened.selectExpr(
        "count(*) AS rows_before", "count_if(status = 'kept') AS rows_after"
    )
    with Warehouse(spark, output_dir).table(
        "screened_lines"
    ).new_commit() as commit_dir:
        run_concurrently(
            spark,
            lambda: write_text_lines(
                valid_records, "line", "line_no", f"{commit_dir}/kept_lines"
            ),
            lambda: write_csv(
                valid_records.select(*BOOK_FIELDS), f"{commit_dir}/cleaned_records"
            ),
            lambda: quarantine.write.parquet(f"{commit_dir}/quarantine"),
            lambda: row_counts.write.parquet(f"{commit_dir}/row_counts"),
        )
    return screened.select("line_no", "status", *BOOK_FIELDS)


def merge_cleaned_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join cleaned records to editions by title and label each pair with its strictest matching normalization level.

    The report ``title_form_pairs`` holds the incremental and cumulative pair counts for each level.
    """
    normalizers = {name: TITLE_KEYS[name] for name in ("raw", "lower_trim", "no_punct")}
    titles = repair.screen_records(read_records(spark, data_dir)).select(
        "line_no", "title"
    )
    editions = repartition_for_parallelism(
        read_table(spark, data_dir, "l2_books"), "id"
    ).selectExpr("id AS l2_id", "isbn", "book_title")
    level = first_matching_key("title", "book_title", normalizers).alias("level")
    joined = join_on_key(
        titles, editions, "title", "book_title", normalizers["no_punct"]
    )
    pairs = materialize(
        joined.select("line_no", "l2_id", level, "title", "isbn", "book_title")
    )

    new_pair_counts = [count_if(col("level") == name) for name in normalizers]
    counts = {
        name: {"new_pairs": new_count, "n_pairs": cumulative_count}
        for name, new_count, cumulative_count in zip(
            normalizers, new_pair_counts, accumulate(new_pair_counts), strict=True
        )
    }
    Warehouse(spark, output_dir).table("title_form_pairs").replace(
        aggregate_by_label(pairs, "level", counts)
    )
    return pairs


def split_ragged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode variable-width records into one row per CSV cell."""
    return repair.explode_cells(read_records(spark, data_dir))


def field_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines by their number of CSV cells."""
    return cell_count_histogram(
        read_lines(spark, data_dir, "l1_lines"), len(BOOK_FIELDS)
    )


def quote_leading_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote the text before the first list field if it contains extra commas."""
    return repair.quote_leading_field(read_records(spark, data_dir)).drop("line")


def pad_trailing_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the missing trailing delimiter to lines that end in a slash-separated date."""
    return repair.pad_trailing_delimiter(read_records(spark, data_dir)).drop("line")


def fit_width_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record to six fields, merging extra cells into the last field."""
    return parsers.fit_width_merge(read_records(spark, data_dir)).drop("line")


def fit_width_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record to six fields, dropping extra cells."""
    return parsers.fit_width_truncate(read_records(spark, data_dir)).drop("line")


def extract_by_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's fields in pairs, using separate anchor patterns for each pair."""
    return parsers.extract_by_landmarks(read_records(spark, data_dir)).drop("line")


def parse_by_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records on commas if they have the expected comma count, otherwise parse by brackets and quotes."""
    return parsers.parse_by_brackets(read_records(spark, data_dir)).drop("line")


def parse_regex_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records into six fields anchored only on the two list fields."""
    return parsers.parse_loose(read_records(spark, data_dir)).drop("line")


def parse_regex_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records into six fields, respecting single and double quotes and validating the date format."""
    return parsers.parse_quoted(read_records(spark, data_dir)).drop("line")


def parse_from_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records right to left so that extra commas do not shift the date and categories."""
    return parsers.parse_from_right(read_records(spark, data_dir)).drop("line")


def realign_by_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign shifted records by anchoring on the list and date cells and concatenating the cells between them."""
    return parsers.realign_by_anchors(read_records(spark, data_dir)).drop("line")


def reassign_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign each record's cells to the six fields using content heuristics."""
    return repair.reassign_by_content(fit_width_merge(spark, data_dir).drop("n_cells"))


def parser_date_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the format patterns that each of six parsers produces in the date field, in a single file scan."""
    parsers_by_name = {
        "fit_width_truncate": parsers.fit_width_truncate,
        "parse_by_brackets": parsers.parse_by_brackets,
        "parse_regex_loose": parsers.parse_loose,
        "parse_regex_quoted": parsers.parse_quoted,
        "parse_from_right": parsers.parse_from_right,
        "repair_raw_lines": repair.repair_records,
    }
    dates = read_records(spark, data_dir).select("line")
    for name, parser in parsers_by_name.items():
        dates = parser(dates).select(*dates.columns, col("publisheddate").alias(name))
    unpivoted = dates.unpivot([], list(parsers_by_name), "parser", "date")
    return unpivoted.groupBy("parser", shape_mask("date").alias("shape")).agg(
        count("*").alias("n_records")
    )
