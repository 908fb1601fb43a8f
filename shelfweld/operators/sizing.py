"""Broadcast and partitioning helpers based on optimizer size estimates. They trigger no jobs and never affect results."""

from __future__ import annotations

from pyspark.sql import DataFrame

# At or above this many bytes per core, a scan has enough row groups to use every core.
WELL_SPLIT_BYTES = 64 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcast(df: DataFrame, growth_factor: int = 1) -> bool:
    """Check whether the estimated size times ``growth_factor`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return growth_factor * estimate_size_bytes(df) <= threshold


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parallelism(
    df: DataFrame,
    *keys: str,
    sized_by: DataFrame | None = None,
    bytes_per_task: int = 256 << 10,
) -> DataFrame:
    """Repartition a mid-sized input by a high-cardinality key before expensive per-row work.

    Mid-sized inputs have too few row groups to use all cores. Very small or large inputs are returned unchanged.
    The size of a join cannot be estimated, so pass its source DataFrame as ``sized_by`` to use that estimate instead.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df if sized_by is None else sized_by)
    n_partitions = min(n_cores, size_bytes // bytes_per_task)
    return (
        df.repartition(n_partitions, *keys)
        if n_partitions > 1 and size_bytes < n_cores * WELL_SPLIT_BYTES
        else df
    )
