"""Read and write text and CSV files, preserving their content verbatim."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)
from pyspark.sql.types import StructType

from shelfweld.operators.ordering import with_running_total
from shelfweld.operators.skew import lookup_join
from shelfweld.sources import files
from shelfweld.sources.scratch import materialize

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to the NUL character, so a NUL next to a quote would be dropped.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multiline CSV file is not splittable and is read by a single task, so cap the size of each file.
_RECORDS_PER_FILE = 1_000_000


def read_text_lines(
    spark: SparkSession, path: str, skip_files: DataFrame | None = None, start: int = 1
) -> DataFrame:
    """Read a UTF-8 text file or directory as ``line_no, file_name, line``, numbered by file name and position.

    ``file_name`` is relative to the directory, so it is stable when the directory moves. Files whose
    ``file_name`` is in ``skip_files`` are excluded. Each task reads its split in order, so only the per-split
    line counts need sorting, not the lines themselves.
    """
    split_keys = ["file_name", "split_start"]
    lines = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line"),
        )
    )
    splits = lines.groupBy("uri", "split_start").agg(
        count("*").alias("n_lines"), F.max("place").alias("last_place")
    )
    splits = splits.withColumn(
        "file_name", _relative_path(col("uri"), files.depth(spark, path))
    )
    if skip_files is not None:
        splits = splits.join(skip_files, "file_name", "anti")
    split_ends = materialize(
        with_running_total(splits, split_keys, "n_lines", "n_so_far")
    )
    line_no = expr(f"{start - 1}L + n_so_far - (last_place - place) AS line_no")
    return lookup_join(lines, split_ends, ["uri", "split_start"]).select(
        line_no, "file_name", "line"
    )


def write_text_lines(df: DataFrame, column: str, order_by: str, path: str) -> None:
    """Write one column verbatim. The output is globally sorted when the part files are read in name order."""
    df.select(order_by, column).orderBy(order_by).select(column).write.text(path)


def write_csv(df: DataFrame, path: str, folder_per: str | None = None) -> None:
    """Write CSV with a header. Nulls and empty strings are both written as empty fields."""
    writer = df.write.options(
        **_CSV_DIALECT, emptyValue="", lineSep="\n", maxRecordsPerFile=_RECORDS_PER_FILE
    )
    (writer.partitionBy(folder_per) if folder_per else writer).csv(path)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV, mapping columns by position. Empty fields become null, and a malformed record fails the job.

    Without a schema, column names come from the header and all columns are strings.
    """
    return spark.read.options(**_CSV_DIALECT, multiLine=True, mode="FAILFAST").csv(
        paths, schema=schema
    )


def _relative_path(uri: Column, depth: int) -> Column:
    """Return a URI's decoded path without its first ``depth`` components, always keeping the file name."""
    encoded = regexp_replace(uri, rf"\A[^/]*(?://[^/]*)?/(?:[^/]+/){{0,{depth}}}", "")
    return url_decode(replace(encoded, lit("+"), lit("%2B")))
