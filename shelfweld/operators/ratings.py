"""Compute averages of ratings stored as strings.

Only numeric ratings are counted, including zeros. Averages are derived from per-ISBN totals, which can be
re-aggregated later. Spark sums them map-side, so a best seller's ratings are never shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, try_divide, zeroifnull

from shelfweld.functions.values import numeric_value
from shelfweld.operators.skew import lookup_join, pair_join
from shelfweld.sources.scratch import materialize


def rating_totals(
    ratings: DataFrame, keys: Sequence[str] = ("isbn",), rating_col: str = "book_rating"
) -> DataFrame:
    """Return ``n_rows`` per key (including null keys), plus ``n_ratings`` and ``rating_sum`` for numeric ratings."""
    parsed = ratings.select(*keys, numeric_value(rating_col).alias("_rating"))
    return parsed.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        count("_rating").alias("n_ratings"),
        F.sum("_rating").alias("rating_sum"),
    )


def mean_rating() -> Column:
    """Compute ``avg_rating`` from the output of ``rating_totals``, or null if there are no ratings."""
    return try_divide("rating_sum", "n_ratings").alias("avg_rating")


def compute_average_ratings(
    ratings: DataFrame, key: str = "isbn", rating_col: str = "book_rating"
) -> DataFrame:
    return rating_totals(ratings, [key], rating_col).select(key, mean_rating())


def join_averages(
    items: DataFrame, averages: DataFrame, key: str = "isbn"
) -> DataFrame:
    """Left join per-key averages onto ``items``. Unmatched items get nulls."""
    return lookup_join(items, averages, [key], "left")


def with_correlated_average(
    items: DataFrame,
    ratings: DataFrame,
    key: str = "isbn",
    rating_col: str = "book_rating",
) -> DataFrame:
    """Add ``avg_rating`` using a correlated scalar subquery. Intended for ad hoc use.

    Spark rewrites it into an aggregation and a join like the one in ``join_averages``, but without salting.
    """
    item_ratings = ratings.alias("rating").filter(
        col(f"rating.{key}") == col(f"item.{key}").outer()
    )
    return items.alias("item").withColumn(
        "avg_rating", item_ratings.select(avg(numeric_value(rating_col))).scalar()
    )


def compute_pooled_ratings(
    links: DataFrame, editions: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compute ``n_isbns``, ``n_ratings`` and ``avg_rating`` per ``l1_group`` over its linked editions' distinct ISBNs.

    ``editions`` must have ``l2_group, isbn``. ISBNs unique to one edition group are pre-aggregated before the
    join with ``links``. ISBNs shared by several groups stay in separate rows so they can be deduplicated.
    Groups without an ISBN are excluded.
    """
    group_isbns = materialize(editions.select("l2_group", "isbn").dropna().distinct())
    isbn_totals = (
        group_isbns.groupBy("isbn")
        .agg(expr("count(*) > 1 AS shared"))
        .join(totals, "isbn", "left")
    )
    dedup_key = expr(
        "struct(IF(shared, isbn, NULL) AS isbn, IF(shared, NULL, l2_group) AS l2_group) AS bundle"
    )
    sum_exprs = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("n_isbns", "n_ratings", "rating_sum")
    ]
    edition_totals = lookup_join(group_isbns, isbn_totals, ["isbn"]).withColumn(
        "n_isbns", lit(1)
    )
    subtotals = materialize(
        edition_totals.groupBy("l2_group", dedup_key).agg(*sum_exprs)
    )
    linked_subtotals = (
        pair_join(links.select("l1_group", "l2_group"), subtotals, ["l2_group"])
        .drop("l2_group")
        .distinct()
    )
    return (
        linked_subtotals.groupBy("l1_group")
        .agg(*sum_exprs)
        .select("l1_group", "n_isbns", "n_ratings", mean_rating())
    )
