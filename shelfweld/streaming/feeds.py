"""Streaming jobs.

Each job reads a table's path as a file stream. ``files_per_batch`` limits the micro-batch size. If a trigger
``interval`` is set, the job keeps running instead of returning once all available data is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfweld.operators import repair
from shelfweld.operators.best_match import TitleIndex, best_candidates
from shelfweld.operators.ratings import mean_rating, rating_totals
from shelfweld.operators.sizing import repartition_for_parallelism
from shelfweld.operators.updates import flag_members
from shelfweld.sources.scratch import materialize, scratch_scope
from shelfweld.sources.tables import read_table, stream_table
from shelfweld.sources.warehouse import ROWS_PART, SNAPSHOT, Table, Warehouse
from shelfweld.streaming.runner import MergeOnReadTable, run_stream


def stream_rating_averages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the mean rating per ISBN in the ``feed_averages`` table, upserting the ISBNs that change."""
    averages = MergeOnReadTable(
        Warehouse(spark, output_dir).table("feed_averages"), "isbn"
    )
    totals = rating_totals(_read_deduplicated_events(spark, data_dir, files_per_batch))
    updates = totals.select(
        "isbn", col("n_rows").alias("n_events"), "n_ratings", mean_rating()
    )
    run_stream(updates, averages.table, averages.upsert, interval)
    return averages.read()


@scratch_scope()
def stream_daily_rating_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track feed quality by rating date: event count, invalid ratings, unknown ISBNs and mean rating.

    A late event updates the row for its event date in ``daily_rating_quality``, however late it arrives.
    """
    table = Warehouse(spark, output_dir).table("daily_rating_quality")
    known_isbns = materialize(
        read_table(spark, data_dir, "l2_books").select("isbn").distinct()
    )

    def update_daily_metrics(events: DataFrame, label: str) -> None:
        dated_events = events.withColumn("rating_day", col("rated_at").cast("date"))
        totals = materialize(rating_totals(dated_events, ["rating_day", "isbn"]))
        counts = flag_members(totals, known_isbns, ["isbn"], "known").selectExpr(
            "rating_day",
            "n_rows AS n_events",
            "IF(known, 0, n_rows) AS n_orphans",
            "n_ratings",
            "rating_sum",
        )
        table.commit(
            f"{label}-{SNAPSHOT}",
            rows=_merge_with_stored_counts(counts, ["rating_day"], table),
        )

    run_stream(
        _read_deduplicated_events(spark, data_dir, files_per_batch),
        table,
        update_daily_metrics,
        interval,
    )
    n_unusable = expr("n_events - n_ratings AS n_unusable")
    return table.read().select(
        "rating_day", "n_events", n_unusable, "n_orphans", mean_rating()
    )


def stream_repair_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate and repair incoming raw lines, and return running counts by parse stage and validation result.

    Each commit to ``repaired_feed`` appends to ``rows`` and ``quarantine`` and writes updated ``counts``.
    """
    table = Warehouse(spark, output_dir).table("repaired_feed")

    def append_batch(lines: DataFrame, label: str) -> None:
        records = repair.to_records(repartition_for_parallelism(lines, "line_no"))
        batch = materialize(
            repair.repair_records(
                records.withColumn("correct", repair.is_wellformed("line"))
            )
        )
        counts = batch.selectExpr(
            "parse_stage", "correct", "1L AS n_records", "bigint(swapped) AS n_swapped"
        )
        table.commit(
            label,
            rows=batch.filter("parse_stage != 'none'").drop("line"),
            quarantine=batch.filter("parse_stage = 'none'").select("line_no", "line"),
            counts=_merge_with_stored_counts(
                counts, ["parse_stage", "correct"], table, "counts"
            ),
        )

    run_stream(
        stream_table(spark, data_dir, "l1_lines", files_per_batch),
        table,
        append_batch,
        interval,
    )
    return table.read_last("counts")


@scratch_scope()
def stream_link_editions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Link each new edition to its best-matching book, appending matched and unmatched rows to ``edition_links``."""
    table = Warehouse(spark, output_dir).table("edition_links")
    book_index = TitleIndex.of(read_table(spark, data_dir, "l1_books"), "l1")

    def append_batch(editions: DataFrame, label: str) -> None:
        table.commit(
            label,
            rows=best_candidates(
                book_index, TitleIndex.of(editions, "l2"), keep_misses=True
            ),
        )

    run_stream(
        stream_table(spark, data_dir, "l2_books", files_per_batch).drop("isbn"),
        table,
        append_batch,
        interval,
    )
    return table.read()


def _read_deduplicated_events(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Read the rating feed, deduplicated by ``event_id``. There is no watermark, so late events are never dropped."""
    return (
        stream_table(spark, data_dir, "rating_feed", files_per_batch)
        .drop("user_id")
        .dropDuplicates(["event_id"])
    )


def _merge_with_stored_counts(
    counts: DataFrame, keys: list[str], table: Table, part: str = ROWS_PART
) -> DataFrame:
    """Add a micro-batch's counts to those of the latest commit, grouped by ``keys``."""
    combined = counts.unionByName(table.read_last(part)) if table.exists() else counts
    return combined.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in counts.columns if name not in keys)
    )
