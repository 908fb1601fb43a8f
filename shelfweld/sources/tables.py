"""Read input tables from a data directory using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfweld.operators.sizing import repartition_for_parallelism
from shelfweld.operators.skew import lookup_join
from shelfweld.sources import files
from shelfweld.sources.schemas import TABLE_SCHEMAS, to_ddl
from shelfweld.sources.text_files import read_text_lines
from shelfweld.sources.warehouse import Warehouse

# Input tables that are stored under a different name in the warehouse.
_STORED_TABLE_NAMES = {"old_catalog": "catalog"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (file or directory), falling back to the warehouse table in ``data_dir``."""
    if not files.exists(spark, table_path(data_dir, name)):
        return (
            Warehouse(spark, data_dir)
            .table(_STORED_TABLE_NAMES.get(name, name))
            .read()
            .select(*TABLE_SCHEMAS[name])
        )
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def resolve_raw_input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a raw input: ``<name>.parquet`` if it exists, otherwise ``<name>.csv``."""
    parquet_path = table_path(data_dir, name)
    return (
        parquet_path if files.exists(spark, parquet_path) else f"{data_dir}/{name}.csv"
    )


def read_raw_input(
    spark: SparkSession, path: str, name: str, ingested_files: DataFrame | None = None
) -> DataFrame:
    """Read one row per physical line from a ``.parquet`` table of lines or a UTF-8 text file or directory.

    ``ingested_files`` lists the ``file_name`` and ``last_line_no`` of previously ingested files, which are skipped.
    For text files, numbering resumes after the highest ``last_line_no`` so that line numbers stay unique.
    """
    if path.endswith(".parquet"):
        lines = repartition_for_parallelism(
            spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(path), "line_no"
        )
        return (
            lines
            if ingested_files is None
            else lookup_join(lines, ingested_files, ["file_name"], "anti")
        )
    last_line_no = (
        0
        if ingested_files is None
        else ingested_files.agg(F.max("last_line_no")).first()[0] or 0
    )
    return read_text_lines(spark, path, ingested_files, last_line_no + 1).select(
        *TABLE_SCHEMAS[name]
    )


def read_lines(
    spark: SparkSession,
    data_dir: str,
    name: str,
    ingested_files: DataFrame | None = None,
) -> DataFrame:
    """Read the lines of the named raw input in ``data_dir``."""
    return read_raw_input(
        spark, resolve_raw_input_path(spark, data_dir, name), name, ingested_files
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a stream that picks up new files under its path."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory. A glob can also match a single file.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
