"""Materialize intermediate results to scratch storage that survives executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfweld.session import run_concurrently
from shelfweld.sources import files

_scratch_dir_lock = threading.Lock()
_stages_in_scope: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "stages_in_scope"
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. On a cluster the executors could
    not see such a folder, so the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _scratch_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfweld-"))
    return (
        f"{configured_dir}/{sc.applicationId}"
        if configured_dir
        else sc.getCheckpointDir()
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once for reuse and truncate its lineage.

    The result is written to Parquet, so downstream steps can prune columns and plan joins using its actual size.
    Disabling dictionary encoding makes the write twice as fast and keeps the on-disk size closer to the broadcast size.
    """
    return _write_stage(df, _stages_in_scope.get([]))


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate results it created."""
    outer_stages = _stages_in_scope.get([])
    with scratch_scope():
        return _write_stage(compute(), outer_stages)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created inside the block.

    Can also be used as a decorator. Results must be written out or consumed before the block exits.
    """
    stages: list[tuple[SparkSession, str]] = []
    token = _stages_in_scope.set(stages)
    try:
        yield
    finally:
        _stages_in_scope.reset(token)
        for spark, stage_path in stages:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, stage_path)
            file_system.delete(hadoop_path, True)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to keep its partitioning and the row order within each partition stable."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def _write_stage(df: DataFrame, stages: list[tuple[SparkSession, str]]) -> DataFrame:
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    stages.append((df.sparkSession, path))
    return df.sparkSession.read.schema(df.schema).parquet(path)
