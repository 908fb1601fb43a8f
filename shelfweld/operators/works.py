"""Consolidate clusters of linked books and editions into one catalog entry per work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from shelfweld.functions.values import MISSING_MARKER
from shelfweld.operators.ratings import mean_rating
from shelfweld.operators.updates import union_all, union_with_label
from shelfweld.sources.schemas import BOOK_FIELDS

WORK_KEY_COLUMNS = ["root_source", "root_id"]


def build_crosswalk(clusters: DataFrame, editions: DataFrame) -> DataFrame:
    """Map the ``source, id, isbn`` of every book and edition to its work key."""
    edition_members = clusters.filter("source = 'l2'").join(
        editions.select("id", "isbn"), "id"
    )
    return union_all(edition_members, clusters.filter("source = 'l1'")).select(
        "source", "id", "isbn", *WORK_KEY_COLUMNS
    )


def consolidate(
    crosswalk: DataFrame,
    books: DataFrame,
    editions: DataFrame,
    rating_totals: DataFrame,
) -> DataFrame:
    """Aggregate each work's member counts, most frequent field values and ratings across its ISBNs.

    ``crosswalk`` comes from ``build_crosswalk`` and ``rating_totals`` from ``rating_totals``. All three
    results are computed in a single aggregation, so very large works are pre-aggregated before the shuffle.
    """
    member_counts = crosswalk.selectExpr(
        *WORK_KEY_COLUMNS,
        "bigint(source = 'l1') AS n_l1",
        "bigint(source = 'l2') AS n_l2",
    )
    isbns = (
        crosswalk.filter("isbn != ''")
        .select(*WORK_KEY_COLUMNS, "isbn")
        .distinct()
        .withColumn("n_isbns", lit(1))
    )
    isbn_ratings = isbns.join(
        rating_totals.select("isbn", "n_ratings", "rating_sum"), "isbn", "left"
    )
    sum_exprs = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ("n_l1", "n_l2", "n_isbns", "n_ratings", "rating_sum")
    )
    top_value_exprs = (
        F.min(when(col("field") == name, col("vote")))["value"].alias(name)
        for name in BOOK_FIELDS
    )
    works = (
        union_all(
            member_counts, isbn_ratings, _rank_field_values(crosswalk, books, editions)
        )
        .groupBy(*WORK_KEY_COLUMNS)
        .agg(*sum_exprs, *top_value_exprs)
    )
    return works.select(
        *WORK_KEY_COLUMNS,
        "n_l1",
        "n_l2",
        *BOOK_FIELDS,
        "n_isbns",
        "n_ratings",
        mean_rating(),
    )


def _rank_field_values(
    crosswalk: DataFrame, books: DataFrame, editions: DataFrame
) -> DataFrame:
    """Build a sort key, ``vote``, for each candidate value per work and ``field``. The lowest key ranks first.

    Values are ordered by source priority, then descending frequency, then code point. Editions are the
    preferred source for the title, and books for all other fields.
    """
    edition_fields = editions.selectExpr(
        "id", "book_title AS title", "book_author AS authors"
    )
    records = union_with_label(
        "source", {"l1": books.select("id", *BOOK_FIELDS), "l2": edition_fields}
    )
    field_values = records.join(crosswalk, ["source", "id"]).unpivot(
        [*WORK_KEY_COLUMNS, "source"], list(BOOK_FIELDS), "field", "value"
    )
    value_counts = (
        field_values.filter(~col("value").isin("", MISSING_MARKER))
        .groupBy(*field_values.columns)
        .count()
    )
    is_fallback = "(source = 'l2') != (field = 'title')"
    return value_counts.selectExpr(
        *WORK_KEY_COLUMNS,
        "field",
        f"struct({is_fallback} AS is_fallback, -count AS rank, value) AS vote",
    )
