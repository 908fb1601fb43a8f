"""Jobs that reshape, sort, validate and export loaded tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_first,
    isnull,
    length,
)

from shelfweld.functions import values
from shelfweld.functions.text import contains_pattern, fully_matches
from shelfweld.operators import constraints, profiling, repair
from shelfweld.operators.fusion import MAX_ISBN_LENGTH
from shelfweld.operators.ordering import page, split_contiguous, top_k, with_row_numbers
from shelfweld.operators.updates import project_to_schema, union_with_label
from shelfweld.sources.schemas import BOOK_FIELDS, CATALOG_SCHEMA, RATING_SCHEMA
from shelfweld.sources.tables import read_table, read_tables
from shelfweld.sources.text_files import read_csv, write_csv
from shelfweld.sources.warehouse import Warehouse


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project both book sources to the unified catalog schema and union them without linking."""
    books, editions = read_tables(spark, data_dir, "l1_books", "l2_books")
    schema = {
        "source_id": "bigint",
        "isbn": "string",
        **dict.fromkeys(BOOK_FIELDS, "string"),
    }
    column_mapping = {"title": col("book_title"), "authors": col("book_author")}
    sources = {
        "l1": project_to_schema(books, schema, source_id=col("id")),
        "l2": project_to_schema(
            editions, schema, source_id=col("id"), **column_mapping
        ),
    }
    return union_with_label("source", sources)


def filter_suspect_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books that failed review or whose title is null, is all digits or contains an HTML entity."""
    is_suspect = (
        ~col("correct")
        | isnull("title")
        | fully_matches("title", "[0-9]+")
        | contains_pattern("title", "&[#A-Za-z]")
    )
    return (
        read_table(spark, data_dir, "l1_books")
        .filter(is_suspect)
        .select("id", "correct", "title", "authors")
    )


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog entries with no missing values."""
    return profiling.complete_rows(read_table(spark, data_dir, "old_catalog"))


def swap_misplaced_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``l1_books`` table with misplaced dates moved from ``categories`` back to ``publisheddate``."""
    updated = repair.swap_misplaced_dates(read_table(spark, data_dir, "l1_books"))
    Warehouse(spark, output_dir).table("l1_books").replace(updated.drop("swapped"))
    return updated.select("id", "swapped", "publisheddate", "categories")


def list_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect, unwrap and reformat the books' string-encoded author and category lists."""
    unpivoted = read_table(spark, data_dir, "l1_books").unpivot(
        "id", ["authors", "categories"], "field", "value"
    )
    return unpivoted.select(
        "id",
        "field",
        values.is_list("value").alias("is_list"),
        values.list_contents("value").alias("contents"),
        values.with_semicolons("value").alias("rewritten"),
    )


def check_published_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format of each publication date and extract a year from it, falling back to ``categories``."""
    return read_table(spark, data_dir, "l1_books").select(
        "id",
        values.is_partial_date("publisheddate").alias("strict_ok"),
        values.is_date_or_missing("publisheddate").alias("lenient_ok"),
        values.first_year("publisheddate", "categories").alias("first_year"),
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary-key, foreign-key and length violations before data is written under those constraints."""
    books, editions, ratings, pairs = read_tables(
        spark, data_dir, "l1_books", "l2_books", "l2_ratings", "pair_reviews"
    )
    return constraints.build_violation_report(
        isbn_primary_key=constraints.primary_key_violations(editions, "isbn"),
        l1_foreign_key=constraints.foreign_key_violations(pairs, "l1_id", books),
        l2_foreign_key=constraints.foreign_key_violations(pairs, "l2_id", editions),
        book_isbn_length=constraints.length_violations(
            editions, "isbn", MAX_ISBN_LENGTH
        ),
        rating_isbn_length=constraints.length_violations(
            ratings, "isbn", MAX_ISBN_LENGTH
        ),
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential surrogate keys, independent of storage layout, to the ratings, which have no primary key."""
    sort_keys = [asc_nulls_last(name) for name in ("isbn", "user_id", "book_rating")]
    return with_row_numbers(
        read_table(spark, data_dir, "l2_ratings"), sort_keys, "id"
    ).select("id", *RATING_SCHEMA)


def sort_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to the catalog by descending rating, then title. Nulls sort as the largest value."""
    entries = read_table(spark, data_dir, "old_catalog").select(
        "id", "title", "avg_rating"
    )
    sort_keys = [desc_nulls_first("avg_rating"), asc_nulls_last("title"), "id"]
    return with_row_numbers(entries, sort_keys).select("position", *entries.columns)


def slice_rows(
    spark: SparkSession, data_dir: str, start: int = 100, stop: int = 150
) -> DataFrame:
    """Paginate the books by row position in id order."""
    books = read_table(spark, data_dir, "l1_books")
    return page(books, "id", start, stop).select("position", *books.columns)


def longest_isbns(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` editions with the longest ISBNs, to size the catalog's ISBN column or find invalid values."""
    editions = (
        read_table(spark, data_dir, "l2_books")
        .filter("isbn IS NOT NULL")
        .withColumn("length", length("isbn"))
    )
    return top_k(editions, [desc("length"), "id"], k).select(
        "position", "id", "isbn", "length", "book_title"
    )


def export_catalog_halves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog to CSV as two contiguous halves in id order, and read them back as one DataFrame.

    The partitions ``half=1`` and ``half=2`` are written to ``catalog_halves`` in a single commit.
    """
    return export_halves(
        read_table(spark, data_dir, "old_catalog"), Warehouse(spark, output_dir)
    )


def export_halves(
    catalog: DataFrame,
    warehouse: Warehouse,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Overwrite ``catalog_halves`` and return the data read back. The commit is aborted if ``check`` raises on it."""
    halves = split_contiguous(catalog.select("id", *CATALOG_SCHEMA), "id", 2, "half")
    with warehouse.table("catalog_halves").new_commit() as commit_dir:
        write_csv(halves.orderBy("half", "id"), commit_dir, folder_per="half")
        exported_df = read_csv(warehouse.spark, commit_dir, halves.schema).select(
            "id", "half", *CATALOG_SCHEMA
        )
        if check:
            check(exported_df)
        return exported_df
