"""Compute completeness metrics for the fused catalog without building it.

An entry's populated cell count is the sum of the counts from its book and its edition. Row counts by group and
cell count are therefore sufficient, which avoids generating pairs or shuffling descriptions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from shelfweld.operators.cascade import MatchCascade
from shelfweld.operators.profiling import count_missing_per_row
from shelfweld.operators.ratings import join_averages
from shelfweld.operators.skew import lookup_join, anti_join
from shelfweld.operators.updates import union_with_label
from shelfweld.sources.schemas import BOOK_FIELDS, CATALOG_SCHEMA

# Columns that each source contributes to a linked entry (linked_cells) and to a single-source entry (cells).
_BOOK_COLUMN_SETS = {"linked_cells": BOOK_FIELDS[1:], "cells": BOOK_FIELDS}
_EDITION_COLUMN_SETS = {
    "linked_cells": ("isbn", "book_title", "avg_rating"),
    "cells": ("isbn", "book_title", "book_author", "avg_rating"),
}


def branch_quality(
    books: DataFrame, editions: DataFrame, avg_ratings: DataFrame
) -> DataFrame:
    """Compute ``n_rows, n_rated, mean_rating, missing_cells, complete_rows`` for each catalog branch."""
    cascade = MatchCascade(
        _with_non_null_counts(books, **_BOOK_COLUMN_SETS),
        _with_non_null_counts(
            join_averages(editions, avg_ratings), **_EDITION_COLUMN_SETS
        ),
        carry=["linked_cells", "cells", "avg_rating"],
    )
    unpaired_by_branch = {
        "l1_only": cascade.unpaired_rows(cascade.left),
        "l2_only": cascade.unpaired_rows(cascade.right),
        "ratings_only": _with_non_null_counts(
            anti_join(avg_ratings, editions, "isbn"), cells=avg_ratings.columns
        ),
    }
    subtotals = _aggregate_ratings(
        union_with_label("branch", unpaired_by_branch), "branch", "cells"
    ).unionByName(_aggregate_linked_ratings(cascade))
    return subtotals.groupBy("branch").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_rated").alias("n_rated"),
        try_divide(F.sum("rating_sum"), F.sum("n_rated")).alias("mean_rating"),
        expr(f"sum(n_rows * ({len(CATALOG_SCHEMA)} - cells)) AS missing_cells"),
        expr(f"sum(IF(cells = {len(CATALOG_SCHEMA)}, n_rows, 0)) AS complete_rows"),
    )


def _aggregate_linked_ratings(cascade: MatchCascade) -> DataFrame:
    """Compute row and rating totals per edition group, weighted by the number of linked books."""
    books, editions = cascade.sides
    book_groups = books.rows.groupBy(
        *books.identity, col("linked_cells").alias("book_cells")
    ).count()
    linked_book_counts = (
        lookup_join(cascade.verified_links, book_groups, books.identity)
        .groupBy(*editions.identity, "book_cells")
        .agg(F.sum("count").alias("n_books"))
    )
    edition_groups = _aggregate_ratings(
        editions.rows, *editions.identity, "linked_cells"
    )
    return edition_groups.join(linked_book_counts, editions.identity).selectExpr(
        "'linked' AS branch",
        "book_cells + linked_cells AS cells",
        *(
            f"{metric} * n_books AS {metric}"
            for metric in ("n_rows", "n_rated", "rating_sum")
        ),
    )


def _with_non_null_counts(df: DataFrame, **column_sets: Sequence[str]) -> DataFrame:
    def count_populated(columns: Sequence[str]) -> Column:
        return len(columns) - count_missing_per_row(df.select(*columns))

    return df.withColumns(
        {name: count_populated(columns) for name, columns in column_sets.items()}
    )


def _aggregate_ratings(entries: DataFrame, *keys: str) -> DataFrame:
    return entries.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        count("avg_rating").alias("n_rated"),
        F.sum("avg_rating").alias("rating_sum"),
    )
