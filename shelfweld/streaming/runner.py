"""Write streams to warehouse tables, committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfweld.operators.updates import get_latest_per_key
from shelfweld.session import default_setting
from shelfweld.sources.scratch import scratch_scope
from shelfweld.sources.warehouse import SNAPSHOT, Table

# State grows with the feed, so use RocksDB to keep it on disk instead of the executor heap.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# With changelog checkpointing, each micro-batch uploads its state changes instead of the state files.
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# A merge-on-read table is compacted into a snapshot after this many delta commits.
COMMITS_PER_SNAPSHOT = 20


def run_stream(
    stream: DataFrame,
    table: Table,
    commit: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> None:
    """Pass each micro-batch to ``commit(batch, label)``, which must make one commit whose label starts with ``label``.

    Without a trigger ``interval`` such as ``"1 minute"``, the call returns once all available data is committed.
    Offsets and state are checkpointed in the table's directory. On restart, Spark replays the last
    micro-batch; if a commit with its label already exists, the batch runs only to rebuild the state.
    """

    def commit_once(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id:010d}"
        if table.commits(f"{label}*"):
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            commit(batch, label)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/_stream"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    spark = stream.sparkSession
    with table.sole_writer():
        with default_setting(
            spark, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        ), default_setting(spark, _CHANGELOG_CHECKPOINTING_KEY, "true"):
            query = writer.foreachBatch(commit_once).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
    if not table.exists():
        commit(spark.createDataFrame([], stream.schema), "empty")


class MergeOnReadTable:
    """A table that supports upserts by writing only the changed rows.

    Each commit stores a delta, and reads return the latest row per key. Deltas are periodically compacted
    into a full snapshot, so a read never merges more than ``COMMITS_PER_SNAPSHOT`` commits.
    """

    def __init__(self, table: Table, key: str):
        self.table = table
        self.key = key

    def upsert(self, updates: DataFrame, label: str) -> None:
        revision = len(self.table.commits())
        rows = updates.withColumn("_revision", lit(revision))
        if revision >= COMMITS_PER_SNAPSHOT:
            merged = get_latest_per_key(
                self.table.read().unionByName(rows), self.key, "_revision"
            )
            rows = merged.withColumn("_revision", lit(0))
            label = f"{label}-{SNAPSHOT}"
        self.table.commit(label, rows=rows)

    def read(self) -> DataFrame:
        return get_latest_per_key(self.table.read(), self.key, "_revision")
