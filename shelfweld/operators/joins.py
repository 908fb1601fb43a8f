"""Equi-joins between sources, and join profiling from per-key counts without running the join."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from shelfweld.functions.text import (
    Key,
    Text,
    alnum_key,
    as_column,
    lower_trim_key,
    no_punct_key,
)
from shelfweld.operators.profiling import aggregate_by_label
from shelfweld.operators.skew import lookup_join, pair_join
from shelfweld.sources.scratch import materialize_all

# The first three keys build on each other, so each matches at least the same titles as the previous one.
TITLE_KEYS: dict[str, Key] = {
    "raw": as_column,
    "lower_trim": lower_trim_key,
    "no_punct": no_punct_key,
    "alnum": alnum_key,
}


def join_on_key(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    key_func: Key = as_column,
    nulls_equal: bool = False,
) -> DataFrame:
    """Inner join on a normalized key. The two sides must not share column names.

    As in SQL, null keys never match. Set ``nulls_equal`` for a null-safe join.
    """
    sides = materialize_all(
        left.withColumn("_key", key_func(left_on)),
        right.withColumn("_key", key_func(right_on)),
    )
    # Wrapping the key in a struct makes the join null-safe, because structs holding null compare equal.
    keyed_dfs = (
        (
            df.withColumn("_key", struct("_key"))
            if nulls_equal
            else df.dropna(subset="_key")
        )
        for df in sides
    )
    return pair_join(*keyed_dfs, ["_key"]).drop("_key")


def first_matching_key(left: Text, right: Text, key_funcs: Mapping[str, Key]) -> Column:
    """Return the name of the first key function that normalizes both strings to the same value."""
    return coalesce(
        *(
            when(key_func(left) == key_func(right), name)
            for name, key_func in key_funcs.items()
        )
    )


def anti_join(
    df: DataFrame, other: DataFrame, on: str, null_aware: bool = False
) -> DataFrame:
    """Return rows whose key is absent from ``other``, with NOT EXISTS semantics: null keys never match.

    ``null_aware`` switches to NOT IN semantics, where a null on either side might equal any value.
    Unlike Spark's built-in NOT IN, this does not require broadcasting ``other``.
    """
    if null_aware and not other.isEmpty():
        df = df.filter(isnotnull(on) & lit(other.filter(isnull(on)).isEmpty()))
    return lookup_join(df, other, [on], "anti").select(*df.columns)


def key_counts(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Count each distinct key, including nulls, as ``n_left`` and ``n_right``. Inputs must have the same columns."""
    combined_keys = left_keys.withColumn("_left", lit(True)).union(
        right_keys.withColumn("_left", lit(False))
    )
    return combined_keys.groupBy(*left_keys.columns).agg(
        expr("count_if(_left) AS n_left"), expr("count_if(NOT _left) AS n_right")
    )


def join_coverage(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Return one row with the row counts of both tables and of their inner, left and anti joins.

    ``left_not_in`` is the row count of the null-aware anti join.
    """
    counts = key_counts(left.select(on), right.select(on)).withColumnRenamed(on, "key")
    totals = counts.withColumn(
        "joins", expr("key IS NOT NULL AND n_left > 0 AND n_right > 0")
    ).selectExpr(
        "sum(n_left) AS left_size",
        "sum(n_right) AS right_size",
        "sum(n_left * n_right) FILTER (WHERE joins) AS inner_rows",
        "sum(n_left) FILTER (WHERE NOT joins) AS left_alone",
        "sum(n_right) FILTER (WHERE NOT joins) AS right_alone",
        "sum(n_left) FILTER (WHERE key IS NULL) AS left_nulls",
        "sum(n_right) FILTER (WHERE key IS NULL) AS right_nulls",
    )
    return totals.fillna(0).selectExpr(
        "left_size",
        "right_size",
        "inner_rows",
        "inner_rows + left_alone AS left_rows",
        "left_alone",
        "right_alone",
        "CASE WHEN right_size = 0 THEN left_size WHEN right_nulls > 0 THEN 0"
        " ELSE left_alone - left_nulls END AS left_not_in",
    )


def profile_join_keys(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    key_funcs: Mapping[str, Key],
) -> DataFrame:
    """Compute join cardinality metrics for each candidate join key.

    Reports the output row count (``n_pairs``), the matched rows on each side, the most pairs for a single
    key value (``largest_group``), and the extra pairs a null-safe join would add (``null_pairs``).
    """

    def explode_keys(df: DataFrame, column: str) -> DataFrame:
        return df.select(
            posexplode(
                array(*(key_func(column) for key_func in key_funcs.values()))
            ).alias("kind", "key")
        )

    match_condition = "key IS NOT NULL AND n_left > 0 AND n_right > 0"
    metrics = {
        "n_pairs": ("sum(n_left * n_right)", match_condition),
        "left_rows": ("sum(n_left)", match_condition),
        "right_rows": ("sum(n_right)", match_condition),
        "largest_group": ("max(n_left * n_right)", match_condition),
        "null_pairs": ("sum(n_left * n_right)", "key IS NULL"),
    }

    def build_metric_exprs(key_index: int) -> dict[str, Column]:
        return {
            metric: expr(
                f"coalesce({agg_expr} FILTER (WHERE kind = {key_index} AND {condition}), 0)"
            )
            for metric, (agg_expr, condition) in metrics.items()
        }

    counts = key_counts(explode_keys(left, left_on), explode_keys(right, right_on))
    return aggregate_by_label(
        counts,
        "key_kind",
        {
            name: build_metric_exprs(key_index)
            for key_index, name in enumerate(key_funcs)
        },
    )
