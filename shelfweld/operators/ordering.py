"""Row numbers, ranks, running totals and slices that avoid moving a whole table or group into one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shelfweld.operators.skew import SkewedKeys, lookup_join
from shelfweld.sources.scratch import checkpoint_partitions

SortOrder = Sequence[Column | str]

# Maximum number of rows to fetch with a top-k; more would overload its single final task.
MAX_TOP_K = 100_000

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str = "position", start: int = 1
) -> DataFrame:
    """Add gapless global row numbers in the given order. Tied rows get consecutive numbers.

    The table is range-partitioned, and each partition is offset by the row count of all preceding ones.
    The result is sorted both across and within partitions.
    """
    sorted_df = _range_partition_and_sort(df, order_by)
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return sorted_df.withColumn(
        output_col, _get_partition_offset(sorted_df, lit(1)) + row_offset + start
    )


def with_running_total(
    df: DataFrame, order_by: SortOrder, weight: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column ``weight``, including the current row."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sorted_df.withColumns(
            {
                "_range": spark_partition_id(),
                output_col: _get_partition_offset(sorted_df, weight),
            }
        )
        .withColumn(output_col, col(output_col) + F.sum(weight).over(partition_window))
        .drop("_range")
    )


def rank_within(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Number the rows of each group from 1. Skewed groups are sorted across tasks. Keys must not be null."""
    group_row_number = (
        row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    skewed_keys = SkewedKeys.within(df, keys)
    if not skewed_keys:
        return df.withColumn(output_col, group_row_number)
    numbered_df = with_row_numbers(
        skewed_keys.heavy_rows(df), [*keys, *order_by], output_col
    )
    group_starts = numbered_df.groupBy(*keys).agg(F.min(output_col).alias("_start"))
    ranked_skewed_df = lookup_join(numbered_df, group_starts, keys).withColumn(
        output_col, expr(f"{output_col} - _start + 1")
    )
    return (
        skewed_keys.light_rows(df)
        .withColumn(output_col, group_row_number)
        .unionByName(ranked_skewed_df.drop("_start"))
    )


def top_k(
    df: DataFrame, order_by: SortOrder, k: int, output_col: str = "position"
) -> DataFrame:
    """Return the first ``k`` rows, numbered from 1. Each task keeps only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(output_col, row_number().over(Window.orderBy(*order_by)))
    )


def slice_by_position(
    df: DataFrame,
    order_by: SortOrder,
    start: int,
    stop: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the rows at zero-based positions from ``start`` (inclusive) to ``stop`` (exclusive)."""
    if stop <= MAX_TOP_K:
        numbered_df = top_k(df, order_by, stop, output_col).withColumn(
            output_col, col(output_col).cast("long") - 1
        )
    else:
        numbered_df = with_row_numbers(df, order_by, output_col, start=0)
    return numbered_df.filter(col(output_col).between(start, stop - 1))


def page(df: DataFrame, unique_key: str, start: int, stop: int) -> DataFrame:
    """Paginate a wide table: run ``slice_by_position`` on the keys only, then push their range down to the scan."""
    page_keys = slice_by_position(df.select(unique_key), [unique_key], start, stop)
    min_key, max_key = page_keys.agg(F.min(unique_key), F.max(unique_key)).first()
    return df.filter(col(unique_key).between(min_key, max_key)).join(
        page_keys, unique_key
    )


def split_contiguous(
    df: DataFrame, unique_key: str, n_parts: int, output_col: str = "part"
) -> DataFrame:
    """Assign rows to parts 1 to ``n_parts`` in key order. Part ``p`` ends at row ``floor(p * n / n_parts)``.

    Only the keys are sorted to find the boundaries; the other columns are not shuffled.
    """
    numbered_keys = with_row_numbers(df.select(unique_key), [unique_key])
    n_rows = numbered_keys.count()
    boundary_positions = (
        [part * n_rows // n_parts + 1 for part in range(1, n_parts)] if n_rows else []
    )
    boundary_keys = dict(
        numbered_keys.filter(col("position").isin(boundary_positions))
        .select("position", unique_key)
        .collect()
    )
    boundary_flags = [
        (col(unique_key) >= boundary_keys[position]).cast("int")
        for position in boundary_positions
    ]
    return df.withColumn(output_col, sum(boundary_flags, lit(1)))


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort and checkpoint, because range boundaries are sampled and could change on recomputation.

    The input partition id breaks ties, so a long run of equal sort keys can be split across partitions.
    """
    return checkpoint_partitions(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def _get_partition_offset(sorted_df: DataFrame, weight: Column | str) -> Column:
    """Return the sum of ``weight`` over all partitions before the row's own. Collects one value per partition."""
    partition_totals = dict(
        sorted_df.groupBy(spark_partition_id()).agg(F.sum(weight)).collect()
    )
    offsets = accumulate(
        (
            partition_totals.get(index, 0)
            for index in range(max(partition_totals, default=0))
        ),
        initial=0,
    )
    return expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[spark_partition_id()]"
    )
