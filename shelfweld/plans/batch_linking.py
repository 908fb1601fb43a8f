"""Resumable jobs that link editions in batches. A book claimed by one batch is excluded from later batches."""

from __future__ import annotations

import logging
import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit

from shelfweld.operators import batches
from shelfweld.operators.best_match import (
    TitleIndex,
    candidate_links,
    build_title_indexes,
)
from shelfweld.operators.matching import BOOK_LINK_SPEC, LinkSpec
from shelfweld.plans.inputs import read_catalogs
from shelfweld.session import run_concurrently
from shelfweld.sources.scratch import materialize, scratch_scope
from shelfweld.sources.tables import read_table
from shelfweld.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# Batch size affects the result; commit size only affects how much progress an interruption can lose. Each commit costs
# several Spark jobs and a scan of the claimed books, so by default long runs use larger commits rather than more.
BATCHES_PER_COMMIT = 8
MAX_COMMITS = 10

# The label of the commit that completes a run.
_FINAL_LABEL = "final"


class BatchRun:
    """A resumable linking run over all editions, with its state persisted in a warehouse.

    The ``link_run`` table is written once, at initialization. It holds the run metadata, the editions with their
    batch numbers, and all their candidate links (``bids``). Each commit to ``link_progress`` atomically appends
    three parts for a range of batches: ``matches`` (all processed editions, matched or not), ``claimed`` books
    and ``status``.
    """

    def __init__(
        self, warehouse: Warehouse, batch_size: int, spec: LinkSpec = BOOK_LINK_SPEC
    ):
        if batch_size < 1:
            raise ValueError("batch_size must be positive")
        self.batch_size = batch_size
        self.spec = spec
        self.opening = warehouse.table("link_run")
        self.progress = warehouse.table("link_progress")

    def complete(
        self,
        books: DataFrame,
        editions: DataFrame,
        batches_per_commit: int | None = None,
    ) -> None:
        """Start the run, or resume it after the last committed batch, and process all remaining batches.

        By default a commit holds ``BATCHES_PER_COMMIT`` batches, or more if needed to finish within ``MAX_COMMITS``.
        """
        if batches_per_commit is not None and batches_per_commit < 1:
            raise ValueError("batches_per_commit must be positive")
        state = self.opening.read_parts() or self._open(books, editions)
        run_metadata = state["run"].first()
        if run_metadata.batch_size != self.batch_size:
            raise ValueError(
                f"this run was opened with batch_size={run_metadata.batch_size}"
            )
        if self.progress.commits(_FINAL_LABEL):
            return
        n_batches = max(1, math.ceil(run_metadata.n_editions / self.batch_size))
        batches_per_commit = batches_per_commit or max(
            BATCHES_PER_COMMIT, math.ceil(n_batches / MAX_COMMITS)
        )
        start_batch = self._stored("batch_no") + 1
        with scratch_scope():
            state["books"] = batches.books_by_span(
                state["books"], state["bids"], start_batch, batches_per_commit
            )
            for first in range(start_batch, n_batches + 1, batches_per_commit):
                last = min(first + batches_per_commit - 1, n_batches)
                with scratch_scope():
                    parts = self._link_batches(
                        state, first, last, run_metadata.n_editions
                    )
                    self.progress.commit(
                        _FINAL_LABEL if last == n_batches else "batches", **parts
                    )
                log.info("Linked %d of %d batches", last, n_batches)

    def matches(self) -> DataFrame:
        return self.progress.read("matches")

    def status(self) -> DataFrame:
        return self.progress.read("status")

    def _open(self, books: DataFrame, editions: DataFrame) -> dict[str, DataFrame]:
        run_metadata = editions.agg(
            lit(datetime.now(UTC)), lit(self.batch_size), count("*")
        )
        with scratch_scope():
            batched_editions = batches.assign_batch_numbers(
                editions, self.batch_size, self.spec
            )
            book_index, edition_index = build_title_indexes(
                books, batched_editions, self.spec, carry=["batch_no"]
            )
            links = candidate_links(book_index, edition_index, self.spec)
            prepared_editions, candidates = batches.place_bids(
                edition_index.side.rows, links
            )
            return self.opening.commit(
                run=run_metadata.toDF("started_at", "batch_size", "n_editions"),
                editions=prepared_editions,
                bids=candidates,
                books=book_index.side.members(links),
            )

    def _stored(self, column: str) -> int:
        """Return the value of a status column as of the last committed batch, or 0 if there is none."""
        return (
            self.progress.read_last("status").agg(F.max(column)).first()[0]
            if self.progress.exists()
            else 0
        )

    def _link_batches(
        self, state: dict[str, DataFrame], first: int, last: int, n_editions: int
    ) -> dict[str, DataFrame]:
        editions = state["editions"].filter(col("batch_no").between(first, last))
        candidates = state["bids"].filter(col("turn").between(first, last))
        available_books = state["books"].filter(col("span") == first)
        if first > 1:
            available_books = batches.unclaimed_books(
                available_books, self.progress.read("claimed")
            )
        matches = materialize(
            batches.claim_books(editions, candidates, available_books)
        )
        status = batches.batch_progress(
            matches, self.batch_size, n_editions, self._stored("total_matched")
        )
        return {
            "matches": matches,
            "claimed": matches.select("l1_id").dropna().distinct(),
            "status": status.withColumn("finished_at", current_timestamp()),
        }


def link_in_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = 1000,
    batches_per_commit: int | None = None,
) -> DataFrame:
    """Link each edition, in title-ordered batches, to its best-matching book not claimed by an earlier batch.

    Rerunning with the same ``output_dir`` resumes after the last committed batch.
    """
    run = BatchRun(Warehouse(spark, output_dir), batch_size)
    run.complete(*read_catalogs(spark, data_dir), batches_per_commit)
    return run.matches()


def link_run_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = 1000,
    batches_per_commit: int | None = None,
) -> DataFrame:
    """Complete the ``link_in_batches`` run and return its running totals after each batch."""
    run = BatchRun(Warehouse(spark, output_dir), batch_size)
    run.complete(*read_catalogs(spark, data_dir), batches_per_commit)
    return run.status().drop("finished_at")


@scratch_scope()
def link_next_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = 5000,
) -> DataFrame:
    """Link the next batch of unprocessed editions to their best unclaimed books, also recording unmatched editions.

    The ``batch_links`` table is seeded with the manually confirmed pairs. Each call appends the parts
    ``matches``, ``processed`` and ``claimed`` in one atomic commit, so a failed call leaves it unchanged.
    Only the first call indexes the books; later calls reuse the ``book_index`` table.
    """
    warehouse = Warehouse(spark, output_dir)
    state_table = warehouse.table("batch_links")
    index_table = warehouse.table("book_index")
    books, editions = read_catalogs(spark, data_dir)

    def get_or_build_book_index() -> TitleIndex:
        if index_table.exists():
            return TitleIndex.from_parts("l1", index_table.read_parts())
        return TitleIndex.from_parts(
            "l1", index_table.commit(**TitleIndex.of(books, "l1").parts())
        )

    def build_batch_index() -> TitleIndex:
        if not state_table.exists():
            confirmed = read_table(spark, data_dir, "pair_reviews").filter("same_book")
            _commit_matches(
                state_table,
                confirmed.selectExpr("l2_id", "l1_id", "1D AS sim").limit(0),
                settled=confirmed,
            )
        unprocessed = editions.join(
            state_table.read("processed").toDF("id"), "id", "anti"
        )
        return TitleIndex.of(batches.first_batch(unprocessed, batch_size), "l2")

    indexes = run_concurrently(spark, get_or_build_book_index, build_batch_index)
    matches = materialize(
        batches.link_one_batch(*indexes, claimed=state_table.read("claimed"))
    )
    return _commit_matches(state_table, matches, settled=matches)


def _commit_matches(
    state_table: Table, matches: DataFrame, settled: DataFrame
) -> DataFrame:
    processed, claimed = (
        settled.select(id_column).dropna().distinct()
        for id_column in ("l2_id", "l1_id")
    )
    return state_table.commit(matches=matches, processed=processed, claimed=claimed)[
        "matches"
    ]
