"""Skew-resistant equi-joins for data where one key holds a large share of the rows.

These joins first count rows per key, using map-side aggregation, and then salt only the skewed keys.
Adaptive Query Execution is not sufficient on its own: it measures bytes read, so it misses a key with
little input that *produces* a billion pairs, and it does not split a join whose other side comes
directly from an aggregation. Salting changes only the partitioning, never the join result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfweld.operators.sizing import (
    estimate_size_bytes,
    is_broadcast,
    get_shuffle_partitions,
)
from shelfweld.session import run_concurrently

# A skewed key in a many-to-many join is split into tiles of about TILE_SIDE x TILE_SIDE pairs.
TILE_SIDE = 500
# A skewed key in a many-to-one join is split into salt buckets of about this many rows.
SLICE_ROWS = 50_000
# Capping the number of skewed keys limits the broadcast to a few megabytes. Any other key accounts for
# less than 1 / MAX_HEAVY_KEYS of the join cost and is joined unsalted.
MAX_HEAVY_KEYS = 100_000
# A single task can handle an input below this size, so lookup joins skip skew detection for it.
SMALL_INPUT_BYTES = 1 << 20


@dataclass(frozen=True)
class SkewedKeys:
    """The most expensive keys of a join, stored as key hashes with their left and right row counts."""

    on: Sequence[str]
    sizes: pa.Table

    @classmethod
    def between(
        cls,
        left: DataFrame,
        right: DataFrame,
        on: Sequence[str],
        min_pairs: int | None = None,
        left_weight: str = "1L",
    ) -> SkewedKeys:
        """Find the join keys that produce more than ``min_pairs`` pairs (default: the size of one tile).

        ``left_weight`` may name a column holding the number of rows that each left row will expand to.
        """
        left_counts = left.selectExpr(*on, f"{left_weight} AS n_left", "0L AS n_right")
        right_counts = right.selectExpr(*on, "0L AS n_left", "1L AS n_right")
        return cls._heaviest(
            left_counts.union(right_counts).dropna(), on, min_pairs or TILE_SIDE**2
        )

    @classmethod
    def within(cls, rows: DataFrame, on: Sequence[str]) -> SkewedKeys:
        """Find the keys, including null, that have more than ``SLICE_ROWS`` rows."""
        if estimate_size_bytes(rows) <= SMALL_INPUT_BYTES:
            return cls(on, pa.table({}))
        return cls._heaviest(
            rows.selectExpr(*on, "1L AS n_left", "0L AS n_right"), on, SLICE_ROWS
        )

    @classmethod
    def _heaviest(
        cls, counts: DataFrame, on: Sequence[str], min_cost: int
    ) -> SkewedKeys:
        """Collect the most expensive keys whose join cost exceeds ``min_cost``.

        Unmatched rows are still shuffled and sorted, so an empty side counts as one row.
        """
        join_cost = expr("double(_n_left) * _n_right")
        top_keys = (
            counts.groupBy(xxhash64(*on).alias("_key_hash"))
            .agg(
                expr("greatest(sum(n_left), 1) AS _n_left"),
                expr("greatest(sum(n_right), 1) AS _n_right"),
            )
            .filter(join_cost > min_cost)
            .orderBy(join_cost.desc())
            .limit(MAX_HEAVY_KEYS)
        )
        return cls(on, top_keys.toArrow())

    def __bool__(self) -> bool:
        return self.sizes.num_rows > 0

    def halved_to(self, remaining_counts: DataFrame) -> SkewedKeys:
        """Return the keys whose pair count is reduced by more than half.

        ``remaining_counts`` has one row per key, with the reduced count in ``n_pairs``.
        """
        reduced_keys = self.with_sizes(remaining_counts).filter(
            "2 * n_pairs < double(_n_left) * _n_right"
        )
        sizes = reduced_keys.select(
            xxhash64(*self.on).alias("_key_hash"), "_n_left", "_n_right"
        )
        return SkewedKeys(self.on, sizes.toArrow())

    def on_both_sides(self) -> SkewedKeys:
        """Return the keys with more than ``TILE_SIDE`` rows on both sides, whose join cost is quadratic."""
        both_skewed = (pc.field("_n_left") > TILE_SIDE) & (
            pc.field("_n_right") > TILE_SIDE
        )
        return SkewedKeys(self.on, self.sizes.filter(both_skewed))

    def heavy_rows(self, df: DataFrame) -> DataFrame:
        return self._join(df, "semi")

    def light_rows(self, df: DataFrame) -> DataFrame:
        return self._join(df, "anti")

    def with_sizes(self, df: DataFrame) -> DataFrame:
        """Add the row counts ``_n_left`` and ``_n_right``, which are null for non-skewed keys."""
        return self._join(df, "left").drop("_key_hash")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        sizes = broadcast(df.sparkSession.createDataFrame(self.sizes))
        return df.join(sizes, xxhash64(*self.on) == col("_key_hash"), how)


def pair_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    heavy: SkewedKeys | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting each skewed key across a two-dimensional grid of tiles.

    Each row gets one salt for its own side and is replicated for every salt of the other side, so each
    pair is produced in exactly one tile. Unless ``heavy`` is given, both inputs are read twice.
    """
    if heavy is None:
        heavy = SkewedKeys.between(left, right, on)
    if not heavy:
        return left.join(right, list(on))

    def compute_num_salts(count_column: str, other_count_column: str) -> Column:
        return expr(
            f"coalesce(ceil({count_column} / greatest({TILE_SIDE}, {TILE_SIDE**2} / {other_count_column})), 1)"
        )

    def partition_by_tile(
        df: DataFrame, row_salt: Column, column_salt: Column
    ) -> DataFrame:
        salted = heavy.with_sizes(df.dropna(subset=on)).select(
            *df.columns, row_salt.alias("_row"), column_salt.alias("_column")
        )
        return salted.repartition(get_shuffle_partitions(df), *on, "_row", "_column")

    n_left_salts = compute_num_salts("_n_left", "_n_right")
    n_right_salts = compute_num_salts("_n_right", "_n_left")
    salted_left = partition_by_tile(
        left, _deterministic_salt(left, n_left_salts), _explode_salts(n_right_salts)
    )
    salted_right = partition_by_tile(
        right, _explode_salts(n_left_salts), _deterministic_salt(right, n_right_salts)
    )
    # Tiles are small but produce many pairs, so Spark must neither broadcast them nor coalesce their partitions.
    return salted_left.join(salted_right.hint("merge"), [*on, "_row", "_column"]).drop(
        "_row", "_column"
    )


def expand_pairs(
    links: DataFrame,
    left: DataFrame,
    left_on: Sequence[str],
    right: DataFrame,
    right_on: Sequence[str],
) -> DataFrame:
    """Expand group-level links into row-level pairs. All three inputs are read twice.

    ``links`` holds both join keys and the two group sizes, ``n_left`` and ``n_right``.
    """
    left_skewed_keys, right_skewed_keys = run_concurrently(
        links.sparkSession,
        lambda: SkewedKeys.between(left, links, left_on),
        lambda: SkewedKeys.between(links, right, right_on, left_weight="n_left"),
    )
    linked_rows = pair_join(
        left, links.drop("n_left", "n_right"), left_on, left_skewed_keys
    )
    return pair_join(linked_rows, right, right_on, right_skewed_keys)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table of any size, salting skewed keys.

    Inner and left joins expect few lookup rows per key; semi and anti joins accept any table. Spark
    broadcasts a small lookup automatically. Otherwise, rows with a skewed key are salted and the matching
    lookup rows are replicated for each salt. Skew is detected on ``rows`` or, if given, on ``keys_of``, an
    upstream table of ``rows`` that is cheaper to compute.
    """
    keys_only = how in ("semi", "anti")
    if is_broadcast(lookup.select(*on) if keys_only else lookup):
        return rows.join(lookup, list(on), how)
    if keys_only:
        lookup = lookup.select(*on).distinct()
    skewed_keys = SkewedKeys.within(rows if keys_of is None else keys_of, on)
    if not skewed_keys:
        return rows.join(lookup, list(on), how)
    max_salts = 8 * get_shuffle_partitions(rows)
    n_salts = expr(f"least(ceil(coalesce(_n_left, 1) / {SLICE_ROWS}), {max_salts})")
    salted_rows = skewed_keys.with_sizes(rows).select(
        *rows.columns, _deterministic_salt(rows, n_salts).alias("_salt")
    )
    replicated_lookup = skewed_keys.with_sizes(lookup).select(
        *lookup.columns, _explode_salts(n_salts).alias("_salt")
    )
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def anti_join(rows: DataFrame, exclusions: DataFrame, key: str) -> DataFrame:
    """Anti join ``rows``, which must be unique on ``key``, to ``exclusions``, which may have any number of duplicates."""
    keys = exclusions.select(key)
    return rows.join(keys if is_broadcast(keys) else keys.distinct(), key, "anti")


def _deterministic_salt(df: DataFrame, n_salts: Column) -> Column:
    """Return a salt that is stable across task retries. Hashing the partition id spreads exact duplicates."""
    return when(
        n_salts > 1, pmod(xxhash64(*df.columns, spark_partition_id()), n_salts)
    ).otherwise(0)


def _explode_salts(n_salts: Column) -> Column:
    return explode(sequence(lit(0), n_salts - 1))
