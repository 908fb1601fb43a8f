"""Input readers shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfweld.operators.loading import with_inferred_types
from shelfweld.operators.repair import to_records
from shelfweld.sources.tables import read_lines, read_table, read_tables
from shelfweld.sources.text_files import read_csv


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw L1 lines, stripping whitespace and dropping blank lines and headers."""
    return to_records(read_lines(spark, data_dir, "l1_lines"))


def read_catalogs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the L1 books and L2 editions tables."""
    return read_tables(spark, data_dir, "l1_books", "l2_books")


def read_catalog_entries(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Read the catalog without ``id``, from its table or from the CSV exports in ``csv_dir`` with inferred types."""
    if csv_dir is None:
        return read_table(spark, data_dir, "old_catalog").drop("id")
    return with_inferred_types(
        read_csv(spark, csv_dir).drop("id", "half"), text_columns=["isbn"]
    )
