"""Jobs that profile the sources and the catalog."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, format_string, isnotnull, lit, when
from pyspark.sql.types import StructField

from shelfweld.functions.text import digit_mask, shape_mask
from shelfweld.functions.values import is_list, is_name, is_prose
from shelfweld.operators import profiling
from shelfweld.operators.associations import association_report
from shelfweld.operators.constraints import DataError
from shelfweld.operators.sizing import repartition_for_parallelism
from shelfweld.operators.updates import union_with_label
from shelfweld.plans.catalog import fuse_catalog
from shelfweld.plans.inputs import read_catalog_entries
from shelfweld.plans.tables import export_catalog_halves, export_halves
from shelfweld.session import run_concurrently
from shelfweld.sources.schemas import BOOK_FIELDS
from shelfweld.sources.scratch import materialize, scratch_scope
from shelfweld.sources.tables import read_table
from shelfweld.sources.warehouse import Warehouse

SOURCE_TABLES = ("l1_books", "l2_books", "l2_ratings")


def profile_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Write the ``catalog_profile`` report: size, missing cells, duplicate rows and complete rows."""
    profile = profiling.table_profile(read_catalog_entries(spark, data_dir, csv_dir))
    return Warehouse(spark, output_dir).table("catalog_profile").replace(profile)


def profile_exported_halves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog to CSV, then read it back with schema inference and profile each column.

    Reports the inferred type and the same completeness metrics as ``source_completeness``.
    """
    warehouse = Warehouse(spark, output_dir)
    export_catalog_halves(spark, data_dir, warehouse.folder)
    return profiling.completeness(
        read_catalog_entries(
            spark, data_dir, warehouse.table("catalog_halves").current()
        )
    )


def publish_fused_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog stored in ``output_dir`` as two CSV partitions and profile the exported data.

    Runs ``fuse_catalog`` first if the catalog does not exist yet.
    """
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.table("catalog").exists():
        fuse_catalog(spark, data_dir, warehouse.folder)
    return publish_catalog(warehouse.table("catalog").read(), warehouse)


@scratch_scope()
def publish_catalog(catalog: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``catalog_halves``, read it back, and overwrite ``published_profile`` with its column profile."""

    def check_row_count(exported_df: DataFrame) -> None:
        stored_count, exported_count = run_concurrently(
            warehouse.spark, catalog.count, exported_df.count
        )
        if exported_count != stored_count:
            raise DataError(
                f"The halves hold {exported_count} entries, but the catalog has {stored_count}"
            )

    # Round so that averages differing only by floating-point error count as one distinct value.
    rounded_rating = when(
        isnotnull("avg_rating"), format_string("%.12e", "avg_rating").cast("double")
    )
    exported_df = materialize(
        export_halves(catalog, warehouse, check_row_count).withColumn(
            "avg_rating", rounded_rating
        )
    )
    entries = exported_df.drop("id", "half")
    column_stats, partition_counts, table_stats = run_concurrently(
        warehouse.spark,
        lambda: profiling.column_profile(entries),
        exported_df.selectExpr(
            "count_if(half = 1) AS first_half_rows",
            "count_if(half = 2) AS second_half_rows",
        ).first,
        profiling.table_profile(entries)
        .select("duplicate_rows", "complete_rows", "complete_pct")
        .first,
    )
    metrics = {
        name: lit(value).cast("double" if name.endswith("_pct") else "long")
        for name, value in (partition_counts.asDict() | table_stats.asDict()).items()
    }
    return warehouse.table("published_profile").replace(
        column_stats.withColumns(metrics)
    )


def profile_words_and_characters(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Compute word and character frequencies in the catalog's text columns to reveal markup and encoding errors."""
    return profiling.count_tokens(
        repartition_for_parallelism(
            read_catalog_entries(spark, data_dir, csv_dir), "isbn", "title"
        )
    )


def profile_columns(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Compute an exact profile of each catalog column: missing and distinct counts, text lengths, rating statistics."""
    return profiling.column_profile(read_catalog_entries(spark, data_dir, csv_dir))


def profile_frequent_values(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent values in each text column of the catalog."""
    return profiling.get_frequent_values(
        read_catalog_entries(spark, data_dir, csv_dir), k
    )


def rating_histogram(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None, bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram of the catalog's average ratings."""
    return profiling.compute_histogram(
        read_catalog_entries(spark, data_dir, csv_dir), "avg_rating", bins
    )


def profile_associations(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Report associations between catalog columns, patterns of missing values and data-quality alerts."""
    return association_report(read_catalog_entries(spark, data_dir, csv_dir))


def source_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, column types and missing values (null, empty string, "NaN") for all source tables."""
    return _profile_each_source(spark, data_dir, profiling.completeness)


def profile_sources_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source tables cheaply, using approximate distinct counts and length quantiles."""
    return _profile_each_source(spark, data_dir, profiling.approximate_text_profile)


def frequent_keys_approx(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the heavy-hitter ISBNs and users in the ratings, with approximate counts."""
    return profiling.find_heavy_hitters(
        read_table(spark, data_dir, "l2_ratings").select("isbn", "user_id"), share
    )


def cell_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count list-like, name-like and prose values in each book column to detect shifted columns."""

    def build_count_exprs(field: StructField) -> dict[str, Column]:
        return {
            "n_values": count(field.name),
            "n_lists": count_if(is_list(field.name)),
            "n_names": count_if(is_name(field.name)),
            "n_prose": count_if(is_prose(field.name)),
        }

    return profiling.aggregate_per_column(
        read_table(spark, data_dir, "l1_books").select(*BOOK_FIELDS), build_count_exprs
    )


def format_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each format pattern in the publication date and publisher columns."""
    books = read_table(spark, data_dir, "l1_books").select("publisheddate", "publisher")
    return profiling.count_format_patterns(
        books, {"digits": digit_mask, "shape": shape_mask}
    )


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate book titles, most frequent first."""
    return profiling.find_duplicate_keys(
        read_table(spark, data_dir, "l1_books"), ["title"]
    )


def _profile_each_source(
    spark: SparkSession, data_dir: str, profile: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_with_label(
        "table_name",
        {name: profile(read_table(spark, data_dir, name)) for name in SOURCE_TABLES},
    )
