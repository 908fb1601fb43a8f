import random
from collections import Counter
from itertools import groupby, pairwise

import pytest

from shelfweld.operators import allocation
from shelfweld.operators.components import connected_components
from shelfweld.plans import linking, linking_sql
from tests.support import collect_multiset, create_df, run_sql


def test_connected_components_of_path_star_and_cycle(spark):
    path = random.Random(10).sample(range(-100, 100), 200)
    star = [(1000, leaf) for leaf in range(500, 560)]
    cycle = [(2001, 2002), (2002, 2000), (2000, 2001), (2000, 2001)]
    edges = create_df(
        spark, [*pairwise(path), *star, *cycle, (3000, 3000)], "a bigint, b bigint"
    )
    members = {-100: path, 500: [1000, *range(500, 560)], 2000: [2000, 2001, 2002]}
    assert collect_multiset(connected_components(edges)) == Counter(
        (node, root) for root in members for node in members[root]
    )


def allocate_sequentially(bids, seats):
    available_seats, assignments = set(seats), {}
    for _, turn_bids in groupby(
        sorted(bids, key=lambda bid: bid[2]), lambda bid: bid[2]
    ):
        candidates = [
            (-score, seat, bidder)
            for bidder, pool, _, score in turn_bids
            for seat_pool, seat in available_seats
            if seat_pool == pool
        ]
        for neg_score, seat, bidder in sorted(candidates):
            assignments.setdefault(bidder, (bidder, seat, -neg_score))
        assigned_seats = {seat for _, seat, _ in assignments.values()}
        available_seats = {
            (pool, seat) for pool, seat in available_seats if seat not in assigned_seats
        }
    return Counter(assignments.values())


def run_allocation(spark, bids, seats):
    bids = create_df(
        spark, bids, "bidder bigint, pool bigint, turn bigint, score double"
    )
    return collect_multiset(
        allocation.allocate(bids, create_df(spark, seats, "pool bigint, seat bigint"))
    )


@pytest.mark.parametrize("bids_per_task", [10**6, 16])
def test_allocation_matches_sequential_reference(spark, monkeypatch, bids_per_task):
    monkeypatch.setattr(allocation, "MAX_BIDS_PER_TASK", bids_per_task)
    rng = random.Random(11)
    bids, seats = [], []
    for base in range(0, 15_000, 100):
        pools = range(base, base + rng.randint(1, 4))
        seats += [
            (rng.choice(pools), seat) for seat in range(base, base + rng.randint(0, 14))
        ]
        last_turn = rng.choice([0, 3, 30])
        for bidder in range(base, base + rng.randint(1, 12)):
            turn = rng.randint(0, last_turn)
            for pool in rng.sample(pools, rng.randint(1, len(pools))):
                bids.append(
                    (
                        bidder,
                        pool,
                        turn + rng.choice([0, 0, 0, last_turn]),
                        rng.choice([0.95, 1.0]),
                    )
                )
    assert run_allocation(spark, bids, seats) == allocate_sequentially(bids, seats)


def test_duplicates_across_two_pools_are_allocated_using_only_joins(spark, monkeypatch):
    monkeypatch.setattr(allocation, "MAX_BIDS_PER_TASK", 10)
    monkeypatch.setattr(
        allocation,
        "_solve_task",
        lambda offers: pytest.fail("the component was not dissolved"),
    )
    bids = [(bidder, pool, bidder, 1.0) for bidder in range(2000) for pool in (0, 1)]
    seats = [(seat % 2, seat) for seat in range(1500)]
    assert run_allocation(spark, bids, seats) == Counter(
        (i, i, 1.0) for i in range(1500)
    )


def test_allocates_oversized_component_with_one_connected_components_call(
    spark, monkeypatch
):
    monkeypatch.setattr(allocation, "MAX_BIDS_PER_TASK", 150)
    calls = []
    monkeypatch.setattr(
        allocation,
        "connected_components",
        lambda df: calls.append(df) or connected_components(df),
    )
    rng = random.Random(19)
    seats = [(seat % 100, seat) for seat in range(450)]
    bids = [
        (bidder, pool, bidder // 2, rng.random())
        for bidder in range(500)
        for pool in rng.sample(range(100), 3)
    ]
    assert run_allocation(spark, bids, seats) == allocate_sequentially(bids, seats)
    assert len(calls) == 1


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_one_to_one_links_match_greedy_reference(
    spark, sample_data, odd_data, empty_data, data
):
    data_dir = {
        "sample": str(sample_data / "sf0.01"),
        "odd": odd_data,
        "empty": empty_data,
    }[data]
    ranked_pairs_sql = f"FROM ({linking_sql.CASCADE_PAIRS}) WHERE authors_match ORDER BY stage, sim DESC, l1_id, l2_id"
    expected = Counter()
    matched_books = set()
    matched_editions = set()
    for pair in (
        run_sql(ranked_pairs_sql, data_dir).drop_columns("authors_match").to_pylist()
    ):
        if pair["l1_id"] not in matched_books and pair["l2_id"] not in matched_editions:
            expected[tuple(pair.values())] += 1
            matched_books.add(pair["l1_id"])
            matched_editions.add(pair["l2_id"])
    assert collect_multiset(linking.one_to_one_links(spark, data_dir)) == expected
