"""Jobs that aggregate and validate user ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, avg, count, explode, expr, when

from shelfweld.functions.values import (
    is_numeric,
    parse_name_list,
    plain_isbn,
    missing_to_null,
)
from shelfweld.operators import joins
from shelfweld.operators.cascade import MatchCascade
from shelfweld.operators.ordering import with_row_numbers
from shelfweld.operators.ratings import (
    compute_average_ratings,
    mean_rating,
    compute_pooled_ratings,
    rating_totals,
    join_averages,
)
from shelfweld.operators.skew import lookup_join
from shelfweld.plans.inputs import read_catalogs
from shelfweld.sources.schemas import EDITION_SCHEMA
from shelfweld.sources.scratch import materialize
from shelfweld.sources.tables import read_table, read_tables
from shelfweld.sources.warehouse import Warehouse


def write_rating_averages(ratings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the ``rating_averages`` table with the average rating per ISBN."""
    return warehouse.table("rating_averages").replace(compute_average_ratings(ratings))


def rating_averages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the table of average ratings per ISBN, ignoring non-numeric ratings."""
    return write_rating_averages(
        read_table(spark, data_dir, "l2_ratings"), Warehouse(spark, output_dir)
    )


def edition_average_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edition to its average rating, keeping unrated editions."""
    editions, ratings = read_tables(spark, data_dir, "l2_books", "l2_ratings")
    rated = join_averages(
        editions.drop("book_author"), compute_average_ratings(ratings)
    )
    return rated.select("id", "isbn", "book_title", "avg_rating")


def author_and_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalog's author and category lists and compute entry counts and the average rating per name."""
    catalog = read_table(spark, data_dir, "old_catalog")
    rated = catalog.withColumn("rating", missing_to_null(catalog.schema["avg_rating"]))
    unpivoted = rated.unpivot("rating", ["authors", "categories"], "field", "value")
    return (
        unpivoted.select(
            "field", "rating", explode(parse_name_list("value")).alias("name")
        )
        .groupBy("field", "name")
        .agg(
            count("*").alias("n_entries"),
            count("rating").alias("n_rated"),
            avg("rating").alias("mean_rating"),
        )
    )


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and average the ratings of each distinct edition. Duplicate edition rows multiply the count."""
    editions, ratings = read_tables(spark, data_dir, "l2_books", "l2_ratings")
    rated = join_averages(
        editions.groupBy(*EDITION_SCHEMA).agg(count("*").alias("copies")),
        rating_totals(ratings),
    )
    return rated.select(
        *EDITION_SCHEMA,
        expr("copies * zeroifnull(n_ratings) AS count_rating"),
        mean_rating(),
    )


def pooled_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's average rating by pooling the ratings of all its linked editions."""
    cascade = MatchCascade(*read_catalogs(spark, data_dir), carry=["isbn"])
    books, editions = cascade.sides
    links = cascade.verified_links
    pooled = compute_pooled_ratings(
        links,
        editions.members(links),
        rating_totals(read_table(spark, data_dir, "l2_ratings")),
    )
    group_ratings = (
        links.select(books.group, *books.identity)
        .distinct()
        .join(pooled, books.group, "left")
    )
    rated = lookup_join(books.rows, group_ratings, books.identity).select(
        "l1_id", "n_isbns", "n_ratings", "avg_rating"
    )
    return rated.fillna(0, ["n_isbns", "n_ratings"])


def rating_value_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct rating values and label each as numeric or non-numeric."""
    value_counts = (
        read_table(spark, data_dir, "l2_ratings")
        .groupBy("book_rating")
        .agg(count("*").alias("n_rows"))
    )
    value_class = when(is_numeric("book_rating"), "numeric").otherwise("non-numeric")
    classified = materialize(
        value_counts.select("book_rating", value_class.alias("value_class"), "n_rows")
    )
    return with_row_numbers(classified, ["value_class", asc_nulls_last("book_rating")])


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ratings whose ISBN has no matching edition."""
    return joins.anti_join(
        *read_tables(spark, data_dir, "l2_ratings", "l2_books"), "isbn"
    )


def recover_orphan_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orphan rating ISBNs to editions after normalizing leading zeros, hyphens, spaces and case."""
    editions, ratings = read_tables(spark, data_dir, "l2_books", "l2_ratings")
    isbn_counts = joins.key_counts(editions.select("isbn"), ratings.select("isbn"))
    recovered = joins.join_on_key(
        isbn_counts.filter("n_left = 0").selectExpr(
            "isbn AS rating_isbn", "n_right AS n_ratings"
        ),
        editions.selectExpr("id AS l2_id", "isbn AS book_isbn"),
        "rating_isbn",
        "book_isbn",
        plain_isbn,
    )
    return recovered.select("rating_isbn", "l2_id", "book_isbn", "n_ratings")


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts for the inner, left and anti joins of editions and ratings without running the joins."""
    coverage = joins.join_coverage(
        *read_tables(spark, data_dir, "l2_books", "l2_ratings"), "isbn"
    )
    return coverage.withColumnsRenamed(
        {
            "left_size": "book_rows",
            "right_size": "rating_rows",
            "left_alone": "unrated_books",
            "right_alone": "orphan_ratings",
            "left_not_in": "surely_unrated",
        }
    )
