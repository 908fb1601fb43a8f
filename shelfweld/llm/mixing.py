"""Interleave sources to target weights with proportionate-fair scheduling (Baruah et al., Algorithmica 1996).

The mix is a sequence of slots, each holding one block of documents from one source. Block ``j`` (0-based) of a
source with weight ``w`` is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each
slot takes the released block with the earliest deadline. No deadline is ever missed, so after any number of slots
every source is less than one block away from its target, and training can stop at any point.

When the weights are integer shares of a period, the schedule repeats with that period. Only one period is
computed, and each document's slot is derived from its rank within its source, using only the DataFrame API.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    row_number,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from shelfweld.llm.steps import MAX_HOT_KEYS, store, stored
from shelfweld.operators.ordering import with_row_numbers

# Caps the period, and therefore the size of the broadcast lane and schedule tables.
MAX_RESOLUTION = 10_000

# Folds over the slots of one period. ``served`` counts the blocks per lane, and ``picks`` lists the lane per slot.
_EARLIEST_DEADLINE_FIRST = """
    aggregate(
        sequence(0, period - 1),
        named_struct('served', array_repeat(0L, size(shares)), 'picks', array_repeat(0, 0)),
        (state, slot) -> transform(
            array(array_min(transform(shares, (share, lane) -> IF(
                state.served[lane] * period DIV share <= slot,
                named_struct('deadline', ((state.served[lane] + 1) * period + share - 1) DIV share, 'lane', lane),
                NULL
            ))).lane),
            pick -> named_struct(
                'served', transform(state.served, (blocks, lane) -> blocks + int(lane = pick)),
                'picks', concat(state.picks, array(pick))
            )
        )[0],
        state -> state.picks
    )
"""


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    n_docs: int | None = None,
    block_docs: int = 4,
    resolution: int = 1000,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    read_all: bool = False,
) -> DataFrame:
    """Interleave sources at their target weights into ``n_docs`` rows (default: the row count of ``docs``).

    The targets are ``weights`` by source, or else each source's row count to the power ``exponent``. They are
    normalized over the sources present and rounded to multiples of ``1 / resolution``. All sources below
    ``1 / resolution`` are scheduled as one pool, whose blocks they fill in proportion to their weights. If the pool
    is still below that, the source with the next lowest weight is added. Sources not in ``weights`` are excluded.

    Each source is read in a pseudorandom order set by ``seed``. If it has more rows than its weight requires,
    the rest are dropped; if it has fewer, it repeats in the next ``epoch``. Returns the gapless ``position``,
    ``doc_id``, ``source``, ``epoch``, the rounded ``target_weight``, the block's ``slot``, ``release`` and
    ``deadline``, and the original row as ``document``.

    With ``read_all`` instead of ``n_docs``, the mix keeps its weights and ends as soon as every row of every
    weighted source has been read once.

    Null is treated as a separate source. Duplicate rows and rows with a null id are included, and rows that
    share an id are read consecutively. The result is empty if the input is empty or has no weighted source.
    """
    if (
        not 1 <= resolution <= MAX_RESOLUTION
        or block_docs < 1
        or min((weights or {}).values(), default=0) < 0
    ):
        raise ValueError(
            f"Needs a resolution of 1 to {MAX_RESOLUTION}, a positive block size and no negative weight"
        )
    if read_all and n_docs is not None:
        raise ValueError("Needs either n_docs or read_all, not both")
    rows = docs.select(
        docs[id_col].alias("doc_id"),
        docs[source_col].cast("string").alias("source"),
        struct("*").alias("document"),
    )
    # The source can be null, so derive a non-null join key from it.
    rows = rows.withColumn("key", concat_ws("=", lit(""), "source"))
    source_counts = store(rows.groupBy("key", "source").agg(count("*").alias("n_rows")))
    if n_docs is None:
        n_docs = source_counts.agg(F.sum("n_rows")).first()[0] or 0
    sources = _assign_lanes(
        source_counts.withColumn("weight", _source_weight(weights, exponent)).filter(
            "weight > 0"
        ),
        resolution,
    )
    lanes = _build_lanes(sources)
    schedule = _build_schedule(lanes)
    if read_all:
        n_docs = _rows_to_exhaust_sources(sources, lanes, block_docs)

    lane_draws_sql = (
        f"({n_docs}L DIV (period * {block_docs}) + 1) * share * {block_docs}"
    )
    quotas = sources.join(broadcast(lanes), "lane_key").selectExpr(
        *(
            "key",
            "n_rows",
            "lane",
            "share",
            "period",
            "n_sources",
            "parts / lane_parts AS portion",
        ),
        f"ceil(parts / lane_parts * ({lane_draws_sql} + n_sources)) AS quota",
    )
    draws = (
        _rank_within_sources(rows, quotas, seed)
        .filter("rank < quota")
        .withColumn(
            "epoch", expr("explode(sequence(0L, (quota - 1 - rank) DIV n_rows))")
        )
        .withColumn("draw", expr("epoch * n_rows + rank"))
    )
    if not lanes.filter("n_sources > 1").isEmpty():
        draws = _merge_pooled_draws(draws, seed)
    mix = (
        draws.withColumn("block", expr(f"draw DIV {block_docs}"))
        .withColumn("turn", expr("block % share"))
        .join(broadcast(schedule), ["lane", "turn"])
        .withColumn("slot", expr("block DIV share * period + phase"))
        .selectExpr(
            f"slot * {block_docs} + draw % {block_docs} AS position",
            *(
                "doc_id",
                "source",
                "epoch",
                "share / period * portion AS target_weight",
                "slot",
            ),
            "block * period DIV share AS release",
            "((block + 1) * period + share - 1) DIV share AS deadline",
            "document",
        )
        .filter(col("position") < n_docs)
    )
    if read_all:
        first_epoch_end = mix.filter("epoch = 0").agg(F.max("position")).first()[0] or 0
        return mix.filter(col("position") <= first_epoch_end)
    return mix


def _rows_to_exhaust_sources(
    sources: DataFrame, lanes: DataFrame, block_docs: int
) -> int:
    """Return a row count, in whole periods, that exhausts every source, with one draw of slack per pooled source."""
    n_periods_sql = (
        f"ceil((n_rows * lane_parts / parts + n_sources) / (share * {block_docs}))"
    )
    required_rows = sources.join(broadcast(lanes), "lane_key").selectExpr(
        f"max({n_periods_sql} * period * {block_docs})"
    )
    return required_rows.first()[0] or 0


def _source_weight(weights: Mapping[str, float] | None, exponent: float) -> Column:
    if weights is None:
        return F.pow("n_rows", exponent)
    sources = lit(list(weights)).cast("array<string>")
    values = lit([*map(float, weights.values())])
    return try_element_at(
        map_from_arrays(sources, values.cast("array<double>")), col("source")
    )


def _assign_lanes(sources: DataFrame, resolution: int) -> DataFrame:
    """Add ``parts`` (weights scaled to sum to ``resolution``) and ``lane_key`` (the source's key, or "pool")."""
    total_weight = sources.agg(F.sum("weight")).first()[0] or 1.0
    scaled = sources.withColumn("parts", col("weight") / total_weight * resolution)
    is_pooled = F.round("parts", 6) < 1
    pool_parts, smallest_unpooled_key = scaled.agg(
        F.sum(when(is_pooled, col("parts"))),
        F.min(when(~is_pooled, struct("parts", "key")))["key"],
    ).first()
    if pool_parts and pool_parts < 1:
        is_pooled |= col("key") == smallest_unpooled_key
    return scaled.withColumn("lane_key", when(is_pooled, "pool").otherwise(col("key")))


@stored
def _build_lanes(sources: DataFrame) -> DataFrame:
    """Return each lane (a source or the pool) with its ``share`` of the ``period``, in at most ``resolution`` rows."""
    lane_shares = (
        sources.groupBy("lane_key")
        .agg(F.sum("parts").alias("lane_parts"), count("*").alias("n_sources"))
        .withColumn("share", F.round(F.round("lane_parts", 6)).cast("long"))
    )
    lane = row_number().over(Window.orderBy(desc("share"), "lane_key")) - 1
    return lane_shares.withColumns(
        {"lane": lane, "period": F.sum("share").over(Window.partitionBy())}
    )


@stored
def _build_schedule(lanes: DataFrame) -> DataFrame:
    """Build one period of the schedule, mapping each ``lane`` and block index (``turn``) to a slot (``phase``)."""
    period_shares = lanes.groupBy("period").agg(
        expr("sort_array(collect_list(struct(lane, share))).share AS shares")
    )
    slots = period_shares.select(
        posexplode(expr(_EARLIEST_DEADLINE_FIRST)).alias("phase", "lane")
    )
    return slots.withColumn(
        "turn", row_number().over(Window.partitionBy("lane").orderBy("phase")) - 1
    )


def _rank_within_sources(rows: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Inner join ``rows`` to ``sources`` and add each row's 0-based ``rank`` within its source.

    To avoid skew, each of the largest sources is ranked in about ``sqrt(n_rows)`` hash buckets. Every other source
    holds too small a fraction of the rows to overload a task.
    """
    largest_sources = sources.orderBy(desc("n_rows"), "key").limit(MAX_HOT_KEYS)
    with_n_buckets = rows.join(
        broadcast(largest_sources.selectExpr("key", "ceil(sqrt(n_rows)) AS n_buckets")),
        "key",
        "left",
    )
    id_hash = xxhash64("doc_id", lit(seed))
    bucketed = with_n_buckets.withColumn(
        "bucket", pmod(id_hash, coalesce("n_buckets", lit(1)))
    )
    bucket_sizes = bucketed.groupBy("key", "bucket").count()
    running_total = F.sum("count").over(Window.partitionBy("key").orderBy("bucket"))
    offsets = store(
        bucket_sizes.select(
            "key", "bucket", (running_total - col("count")).alias("offset")
        ).join(sources, "key")
    )
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("key", "bucket").orderBy(id_hash, "doc_id")
        )
        - 1
    )
    return bucketed.join(offsets, ["key", "bucket"]).withColumn(
        "rank", col("offset") + rank_in_bucket
    )


def _merge_pooled_draws(draws: DataFrame, seed: int) -> DataFrame:
    """Renumber the draws of all pooled sources as one sequence, ordered by due time.

    A source's due times are evenly spaced. Each source starts at a hash-based offset within its first
    interval, so that many small sources are spread across the whole mix.
    """
    start_offset = xxhash64("key", lit(seed)) / 2.0**64 + 0.5
    due_times = draws.filter("n_sources > 1").select(
        "key", "draw", ((col("draw") + start_offset) / col("portion")).alias("due")
    )
    merged = with_row_numbers(due_times, ["due", "key"], "pool_draw", start=0)
    return draws.join(merged, ["key", "draw"], "left").withColumn(
        "draw", coalesce("pool_draw", "draw")
    )
