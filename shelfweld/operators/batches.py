"""Link editions in batches. A book claimed in one batch is excluded from all later batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, count, expr

from shelfweld.operators.allocation import allocate
from shelfweld.operators.best_match import TitleIndex, with_best_book, candidate_links
from shelfweld.operators.matching import BOOK_LINK_SPEC, LinkSpec
from shelfweld.operators.ordering import slice_by_position, with_row_numbers
from shelfweld.operators.sizing import is_broadcast
from shelfweld.operators.skew import lookup_join, pair_join, anti_join
from shelfweld.sources.scratch import materialize

_EDITION_GROUP_KEY = ["l2_key", "l2_author"]


def batch_order(spec: LinkSpec = BOOK_LINK_SPEC) -> list[Column]:
    """Return the sort order for batching. Sorting by title tends to put a book's editions in the same batch."""
    return [asc_nulls_last(spec.l2.title), asc(spec.l2.id)]


def first_batch(
    editions: DataFrame, batch_size: int, spec: LinkSpec = BOOK_LINK_SPEC
) -> DataFrame:
    return slice_by_position(
        editions.select(*spec.l2), batch_order(spec), 0, batch_size
    ).drop("position")


def assign_batch_numbers(
    editions: DataFrame, batch_size: int, spec: LinkSpec = BOOK_LINK_SPEC
) -> DataFrame:
    """Select the edition columns used for matching and add a 1-based ``batch_no``."""
    numbered = with_row_numbers(editions.select(*spec.l2), batch_order(spec), start=0)
    return numbered.withColumn(
        "batch_no", expr(f"position DIV {batch_size:d} + 1")
    ).drop("position")


def link_one_batch(
    books: TitleIndex,
    batch: TitleIndex,
    claimed: DataFrame,
    spec: LinkSpec = BOOK_LINK_SPEC,
) -> DataFrame:
    """Return the best unclaimed candidate for every edition in the batch, as ``l2_id, l1_id, sim``."""
    links = candidate_links(books, batch, spec)
    available_books = anti_join(books.side.members(links), claimed, "l1_id")
    available_groups = available_books.groupBy("l1_group").agg(
        F.min("l1_id").alias("first_free"), count("*").alias("n_left")
    )
    available_links = lookup_join(links.drop("n_left"), available_groups, ["l1_group"])
    best_matches = with_best_book(
        available_links.withColumn("l1_group", col("first_free")), batch.side, "left"
    )
    return best_matches.select("l2_id", "l1_id", "sim")


def place_bids(editions: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the editions as ``l2_id, batch_no, bidder``, and each bidder's bids on book groups.

    ``editions`` is ``LinkSource.rows`` with a ``batch_no``, and ``links`` holds their candidate links. Duplicate
    editions within a batch share one bidder. Both results are ordered by batch, so once they are stored, a range of
    batches can be read without a full scan.
    """
    # Each window partition is bounded by the batch size.
    bidder = F.min("l2_id").over(Window.partitionBy("batch_no", *_EDITION_GROUP_KEY))
    with_bidder = materialize(
        editions.repartitionByRange("batch_no").withColumn("bidder", bidder)
    )
    bidders = with_bidder.filter("l2_id = bidder").select(
        *_EDITION_GROUP_KEY, "batch_no", "bidder"
    )
    bids = pair_join(
        bidders,
        links.select(*_EDITION_GROUP_KEY, "l1_group", "sim"),
        _EDITION_GROUP_KEY,
    )
    return (
        with_bidder.select("l2_id", "batch_no", "bidder"),
        bids.selectExpr(
            "bidder", "l1_group AS pool", "batch_no AS turn", "sim AS score"
        ).orderBy("turn"),
    )


def books_by_span(
    books: DataFrame, bids: DataFrame, first: int, span_length: int
) -> DataFrame:
    """Return the rows of ``books`` bid on in each span of ``span_length`` batches, starting at batch ``first``.

    A ``span`` is identified by its first batch number, and ``bid_before`` flags books that an earlier batch also
    bids on. The result is materialized in span order, so one span can be read without a full scan.
    """
    spans = bids.selectExpr(
        "pool AS l1_group", f"turn - pmod(turn - {first:d}, {span_length:d}) AS span"
    ).distinct()
    # Each window partition has at most one row per span.
    bid_before = col("span") > F.min("span").over(Window.partitionBy("l1_group"))
    spans = materialize(
        spans.withColumn("bid_before", bid_before).filter(col("span") >= first)
    )
    return materialize(pair_join(books, spans, ["l1_group"]).orderBy("span", "l1_id"))


def unclaimed_books(books: DataFrame, claimed: DataFrame) -> DataFrame:
    """Filter one span of ``books_by_span`` to the rows whose ``l1_id`` is not in ``claimed``.

    If ``claimed`` is too large to broadcast, it is first reduced to the books with earlier bids.
    """
    if not is_broadcast(claimed):
        claimed = claimed.join(
            materialize(books.filter("bid_before").select("l1_id")), "l1_id", "semi"
        )
    return books.join(claimed, "l1_id", "anti")


def claim_books(
    editions: DataFrame, bids: DataFrame, available_books: DataFrame
) -> DataFrame:
    """Allocate books for consecutive batches at once. Return ``l2_id, batch_no, l1_id, sim``, with nulls if unmatched.

    ``editions`` and ``bids`` are the output of ``place_bids`` for these batches. ``available_books`` holds the
    ``l1_id, l1_group`` of the books they bid on that no earlier batch has claimed.
    """
    allocations = allocate(
        bids, available_books.selectExpr("l1_group AS pool", "l1_id AS seat")
    )
    return editions.join(allocations, "bidder", "left").selectExpr(
        "l2_id", "batch_no", "seat AS l1_id", "score AS sim"
    )


def batch_progress(
    matches: DataFrame, batch_size: int, n_editions: int, n_previously_matched: int
) -> DataFrame:
    """Compute running totals after each batch in ``matches``, continuing from earlier batches."""
    batch_counts = matches.groupBy("batch_no").agg(
        count("*").alias("n_rows"), count("l1_id").alias("n_matched")
    )
    total_processed = (col("batch_no") - 1) * batch_size + col("n_rows")
    # The unpartitioned window has only one row per batch in a single commit.
    total_matched = (
        F.sum("n_matched").over(Window.orderBy("batch_no")) + n_previously_matched
    )
    return batch_counts.select(
        "batch_no",
        total_processed.alias("total_processed"),
        total_matched.alias("total_matched"),
        (total_processed - total_matched).alias("total_unmatched"),
        (n_editions - total_processed).alias("remaining"),
        (total_processed == n_editions).alias("completed"),
    )
