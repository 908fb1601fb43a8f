"""First-come, first-served allocation, computed without a Spark job per turn.

*Seats* belong to *pools* of interchangeable seats. *Bidders* bid on pools with a score and are processed in
turn order. On its turn, an unassigned bidder takes the best available seat: highest score, then lowest seat.
Bidders in the same turn act simultaneously and may share a seat, which is unavailable to all later turns.

Order only matters among competing bids, so most of the work can run in parallel:

- The k-th turn to bid on a pool gets at worst the pool's k-th seat. Ranking turns and seats and joining
  on rank gives each bid that seat as its *offer*.
- If a pool's bidders bid on no other pool, every offer is final. This resolves duplicate groups of any size.
- The remaining pools form connected components. Those that fit in a task are solved by fixed-point iteration
  on arrays.
- An oversized component is pruned with joins that drop bids that cannot win regardless of earlier turns, which
  usually breaks it up. What remains is a true dependency chain: a task solves its earliest turns, and the
  rest is pruned again.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_and,
    col,
    count,
    dense_rank,
    expr,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfweld.operators.components import connected_components, build_star_edges
from shelfweld.operators.ordering import rank_within, with_running_total
from shelfweld.operators.sizing import get_shuffle_partitions
from shelfweld.operators.skew import lookup_join, anti_join
from shelfweld.operators.updates import flag_members, union_all
from shelfweld.session import register_pickle_by_value
from shelfweld.sources.scratch import materialize, materialize_all

register_pickle_by_value(__name__)

MAX_BIDS_PER_TASK = 500_000
# Fixed-point iteration runs on about this many bids at a time, which bounds the cost of a long dependency chain.
_BIDS_PER_STEP = 512

_BID_COLUMNS = ("bidder", "pool", "turn", "score")
_WIN_COLUMNS = ("bidder", "seat", "score")


def allocate(bids: DataFrame, seats: DataFrame) -> DataFrame:
    """Return ``bidder, seat, score`` for every bidder that is assigned a seat.

    ``bids`` has ``bidder, pool, turn, score``, where ``turn`` is a number or a struct of numbers. ``seats`` has
    ``pool, seat``. Bidders, pools and seats are bigint. Each seat belongs to exactly one pool, and a bidder bids on
    a pool at most once.
    """
    bids, seats = materialize_all(
        bids.select(*_BID_COLUMNS), seats.select("pool", "seat")
    )
    if bids.count() <= MAX_BIDS_PER_TASK:
        return _allocate_in_single_task(bids, seats)

    seats = lookup_join(seats, bids, ["pool"], "semi")
    components = connected_components(
        build_star_edges(bids, "bidder", "pool")
    ).withColumnRenamed("node", "pool")
    bids, seats = materialize_all(
        lookup_join(bids, components, ["pool"], "left"), seats
    )
    results = []
    while not bids.isEmpty():
        if not _find_oversized_components(bids).isEmpty():
            bids, seats = materialize_all(*_merge_equivalent_pools(bids, seats))
            bids = materialize(_prune_bids(bids, seats))
        assignments, pending_bids = _allocate_within_task_limit(bids, seats)
        results.append(assignments)
        seats = materialize(anti_join(seats, assignments, "seat"))
        unassigned_bids = lookup_join(pending_bids, assignments, ["bidder"], "anti")
        bids = materialize(
            lookup_join(unassigned_bids, seats, ["pool"], "semi", keys_of=pending_bids)
        )
    return union_all(*results)


def _allocate_in_single_task(bids: DataFrame, seats: DataFrame) -> DataFrame:
    """Allocate seats when all bids fit in one task, which bounds window sizes and avoids computing components.

    Pools whose bidders bid on no other pool are hash-partitioned across tasks; contested pools share a single task.
    """
    pool_window = Window.partitionBy("pool")
    partition_id = pmod(xxhash64("pool"), get_shuffle_partitions(bids))
    ranked = bids.withColumn(
        "is_sure", count("*").over(Window.partitionBy("bidder")) == 1
    ).withColumns(
        {
            "rank": dense_rank().over(pool_window.orderBy("turn")).cast("long"),
            "task": when(bool_and("is_sure").over(pool_window), partition_id).otherwise(
                -1
            ),
        }
    )
    return _solve(
        ranked.join(
            rank_within(seats, ["pool"], ["seat"], "rank"), ["pool", "rank"], "left"
        )
    )


def _allocate_within_task_limit(
    bids: DataFrame, seats: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Resolve final offers and as many turns per component as fit in a task. Return assignments and pending bids."""
    undecided = _flag_guaranteed_bids(bids).filter("NOT is_sure")
    offers = materialize(
        _with_offers(flag_members(bids, undecided, ["pool"], "contested"), seats)
    )
    contested = offers.filter("contested")
    contested = materialize(
        lookup_join(contested, _turn_limits(contested), ["component"], "left")
    )
    within_limit = expr("next_turn IS NULL OR turn < next_turn")
    # An oversized first turn can skip the solver: no seat is taken yet, so its offers are final.
    is_oversized_first_turn = ~within_limit & expr("turn = first_turn")
    final_offers = union_all(
        offers.filter("NOT contested"), contested.filter(is_oversized_first_turn)
    )
    n_tasks = 4 * contested.filter(within_limit).count() // MAX_BIDS_PER_TASK + 1
    solved = _solve(
        contested.filter(within_limit).withColumn(
            "task", pmod(xxhash64("component"), n_tasks)
        )
    )
    pending_bids = contested.filter(~within_limit & ~is_oversized_first_turn).select(
        *_BID_COLUMNS, "component"
    )
    return (
        materialize(union_all(_select_best_offers(final_offers), solved)),
        pending_bids,
    )


def _with_offers(bids: DataFrame, seats: DataFrame) -> DataFrame:
    """Add the offered ``seat`` to each bid, or null if the pool has too few seats."""
    turns = rank_within(
        bids.select("pool", "turn").distinct(), ["pool"], ["turn"], "rank"
    )
    return bids.join(_lookup_seats_by_rank(turns, seats), ["pool", "turn"], "left")


def _lookup_seats_by_rank(turns: DataFrame, seats: DataFrame) -> DataFrame:
    return turns.join(
        rank_within(seats, ["pool"], ["seat"], "rank"), ["pool", "rank"]
    ).select("pool", "turn", "seat")


def _flag_guaranteed_bids(bids: DataFrame) -> DataFrame:
    """Flag a bidder's only bid with ``is_sure``: it is guaranteed to take a seat if its pool has one left."""
    return lookup_join(
        bids, bids.groupBy("bidder").agg(expr("count(*) = 1 AS is_sure")), ["bidder"]
    )


def _find_oversized_components(bids: DataFrame) -> DataFrame:
    return (
        bids.groupBy("component")
        .count()
        .dropna()
        .filter(col("count") > MAX_BIDS_PER_TASK)
    )


def _merge_equivalent_pools(
    bids: DataFrame, seats: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge pools with identical sets of bids, compared by a 128-bit digest."""
    digest = [
        bit_xor(xxhash64(lit(seed), "bidder", "turn", "score")) for seed in range(2)
    ]
    pools = materialize(bids.groupBy("pool").agg(array(*digest).alias("digest")))
    pool_mapping = materialize(
        build_star_edges(pools, "digest", "pool").toDF("pool", "twin")
    )
    return (
        lookup_join(bids, pool_mapping.filter("pool = twin"), ["pool"], "semi"),
        lookup_join(seats, pool_mapping, ["pool"]).selectExpr("twin AS pool", "seat"),
    )


def _prune_bids(bids: DataFrame, seats: DataFrame) -> DataFrame:
    """Drop bids whose best case is no seat, or a seat worse than one of the bidder's offers.

    The best case assumes that earlier turns take only the seats they are guaranteed to take.
    """
    turns = (
        _flag_guaranteed_bids(bids)
        .groupBy("pool", "turn")
        .agg(expr("max(int(is_sure)) AS takes"))
    )
    running_totals = with_running_total(turns, ["pool", "turn"], "takes", "taken")
    pool_offsets = running_totals.groupBy("pool").agg(
        expr("min(taken - takes) AS start")
    )
    ranked = lookup_join(running_totals, pool_offsets, ["pool"]).withColumn(
        "rank", expr("taken - takes - start + 1")
    )
    best_case = bids.join(_lookup_seats_by_rank(ranked, seats), ["pool", "turn"])
    offers = _with_offers(bids, seats).filter("seat IS NOT NULL")
    worst_case = offers.groupBy("bidder").agg(
        F.min(_offer_sort_key()).alias("at_worst")
    )
    with_bounds = lookup_join(best_case, worst_case, ["bidder"], "left", keys_of=bids)
    return with_bounds.filter(
        isnull("at_worst") | (_offer_sort_key() <= col("at_worst"))
    ).select(*bids.columns)


def _offer_sort_key() -> Column:
    """Return the sort key for a bidder's offers. The offer with the lowest key wins."""
    return struct("turn", (-col("score")).alias("rank"), "seat")


def _turn_limits(contested: DataFrame) -> DataFrame:
    """Return each oversized component's ``first_turn`` and ``next_turn``, the first turn to exceed the task limit."""
    turns = lookup_join(
        contested.select("component", "turn"),
        _find_oversized_components(contested),
        ["component"],
        "semi",
    )
    ranked = rank_within(turns, ["component"], ["turn"], "rank").filter(
        col("rank").isin(1, MAX_BIDS_PER_TASK + 1)
    )
    return ranked.groupBy("component").agg(
        F.min("turn").alias("first_turn"), F.max("turn").alias("next_turn")
    )


def _select_best_offers(final_offers: DataFrame) -> DataFrame:
    best_offer = min_by(struct(*_WIN_COLUMNS), _offer_sort_key())
    return (
        final_offers.filter("seat IS NOT NULL")
        .groupBy("bidder")
        .agg(best_offer.alias("best"))
        .select("best.*")
    )


def _solve(offers: DataFrame) -> DataFrame:
    tasks = offers.select("task", *_BID_COLUMNS, "seat").groupBy("task")
    return tasks.applyInArrow(_solve_task, "bidder bigint, seat bigint, score double")


def _solve_task(offers: pa.Table) -> pa.Table:
    """Assign seats, processing turns in batches. The offered seats are the only ones these bids can win."""
    offers = offers.flatten()
    turn_fields = [name for name in offers.column_names if name.startswith("turn")]
    offers = offers.sort_by([(name, "ascending") for name in turn_fields])
    turn = np.cumsum(_is_run_start(*(offers[name].to_numpy() for name in turn_fields)))
    pools, pool = np.unique(offers["pool"].to_numpy(), return_inverse=True)
    bidders, bidder = np.unique(offers["bidder"].to_numpy(), return_inverse=True)
    score = offers["score"].to_numpy()
    offered_seats = (
        offers.select(["pool", "seat"])
        .drop_null()
        .group_by(["pool", "seat"])
        .aggregate([])
    )
    offered_seats = offered_seats.sort_by(
        [("pool", "ascending"), ("seat", "ascending")]
    )
    seats = offered_seats["seat"].to_numpy()
    next_free, pool_end = (
        np.searchsorted(offered_seats["pool"].to_numpy(), pools, side)
        for side in ("left", "right")
    )

    is_assigned = np.zeros(len(bidders), bool)
    assignments = []
    for start, stop in pairwise(
        [*np.unique(np.searchsorted(turn, turn[::_BIDS_PER_STEP])), len(turn)]
    ):
        bids = np.arange(start, stop)[~is_assigned[bidder[start:stop]]]
        bids = bids[np.argsort(pool[bids], kind="stable")]
        # Each (pool, turn) group takes a seat if one of its bids wins, which depends only on earlier turns.
        # Every fixed-point iteration therefore resolves at least one more turn.
        group = np.cumsum(_is_run_start(pool[bids], turn[bids])) - 1
        first_group = group[np.searchsorted(pool[bids], pool[bids])]
        takes_seat = np.zeros(len(bids), bool)
        prev_takes_seat = None
        while not np.array_equal(takes_seat, prev_takes_seat):
            prev_takes_seat = takes_seat
            n_taken = np.cumsum(takes_seat) - takes_seat
            seat_idx = next_free[pool[bids]] + n_taken[group] - n_taken[first_group]
            eligible = np.flatnonzero(seat_idx < pool_end[pool[bids]])
            eligible_bids = bids[eligible]
            eligible = eligible[
                np.lexsort(
                    (
                        seats[seat_idx[eligible]],
                        -score[eligible_bids],
                        turn[eligible_bids],
                        bidder[eligible_bids],
                    )
                )
            ]
            winners = eligible[_is_run_start(bidder[bids[eligible]])]
            takes_seat = np.bincount(group[winners], minlength=len(bids)) > 0
        np.maximum.at(next_free, pool[bids[winners]], seat_idx[winners] + 1)
        is_assigned[bidder[bids[winners]]] = True
        assignments.append(np.stack([bids[winners], seat_idx[winners]]))
    winning_bids, assigned_seat_idx = np.concatenate(assignments, axis=1)
    return pa.table(
        {
            "bidder": bidders[bidder[winning_bids]],
            "seat": seats[assigned_seat_idx],
            "score": score[winning_bids],
        }
    )


def _is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from the previous element in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start
