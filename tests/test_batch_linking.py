import math
from collections import Counter

import pytest

from shelfweld.operators import allocation, batches
from shelfweld.plans.batch_linking import (
    BATCHES_PER_COMMIT,
    link_in_batches,
    link_next_batch,
    link_run_status,
)
from shelfweld.sources.warehouse import Warehouse
from tests.brute_force import linked_in_batches
from tests.support import collect_multiset, read_rows, stopped_at, write_tables


def compute_expected_matches(data_dir, batch_size):
    return linked_in_batches(
        read_rows(data_dir, "l1_books"), read_rows(data_dir, "l2_books"), batch_size
    )


def compute_expected_status(matches):
    status_rows = Counter()
    for batch_no in {row[1] for row in matches}:
        book_ids = [book_id for _, batch, book_id, _ in matches if batch <= batch_no]
        n_unmatched = book_ids.count(None)
        n_remaining = len(matches) - len(book_ids)
        status_rows[
            batch_no,
            len(book_ids),
            len(book_ids) - n_unmatched,
            n_unmatched,
            n_remaining,
            n_remaining == 0,
        ] += 1
    return status_rows


@pytest.mark.parametrize(
    ("data", "batch_size"), [("sample", 1000), ("odd", 1), ("empty", 10)]
)
def test_run_matches_sequential_reference(
    spark, sample_data, odd_data, empty_data, tmp_path, data, batch_size
):
    data_dir = {
        "sample": str(sample_data / "sf0.01"),
        "odd": odd_data,
        "empty": empty_data,
    }[data]
    expected = compute_expected_matches(data_dir, batch_size)
    assert collect_multiset(
        link_in_batches(spark, data_dir, tmp_path, batch_size, batches_per_commit=100)
    ) == Counter(expected)
    assert collect_multiset(
        link_run_status(spark, data_dir, tmp_path, batch_size)
    ) == compute_expected_status(expected)


def test_failed_run_resumes_without_missing_or_duplicate_rows(
    spark, odd_data, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    with stopped_at("link_progress", commit=2):
        link_in_batches(spark, odd_data, tmp_path, batch_size=4, batches_per_commit=15)
    status_rows = warehouse.table("link_progress").read("status").collect()
    assert len(status_rows) == 15 and not any(row.completed for row in status_rows)

    with pytest.raises(ValueError, match="batch_size=4"):
        link_in_batches(spark, odd_data, tmp_path, batch_size=5)

    expected = compute_expected_matches(odd_data, 4)
    assert collect_multiset(
        link_in_batches(spark, odd_data, tmp_path, batch_size=4)
    ) == Counter(expected)
    assert collect_multiset(
        link_run_status(spark, odd_data, tmp_path, batch_size=4)
    ) == compute_expected_status(expected)
    (run,) = warehouse.table("link_run").read("run").collect()
    assert run.started_at < status_rows[0].finished_at


def test_results_are_unchanged_when_claims_are_not_broadcast(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "is_broadcast", lambda claimed_df: False)
    linked_df = link_in_batches(
        spark, odd_data, tmp_path, batch_size=4, batches_per_commit=10
    )
    assert len(Warehouse(spark, tmp_path).table("link_progress").commits()) > 1
    assert collect_multiset(linked_df) == Counter(compute_expected_matches(odd_data, 4))


@pytest.mark.parametrize("few_claims", [True, False])
def test_commit_considers_only_unclaimed_candidate_books(
    spark, tmp_path, monkeypatch, few_claims
):
    books = [
        (i, True, title, None, "['Ann']", None, None, None)
        for i, title in enumerate("AAABCD")
    ]
    editions = [(i, None, title, "Ann") for i, title in enumerate("ABCaaab")]
    data_dir = write_tables(tmp_path, l1_books=books, l2_books=editions)
    output_dir = tmp_path / "output"
    candidates_per_commit = []

    def spy_allocate(bids_df, candidates_df):
        candidates_per_commit.append(
            sorted(row.seat for row in candidates_df.collect())
        )
        return allocation.allocate(bids_df, candidates_df)

    monkeypatch.setattr(batches, "allocate", spy_allocate)
    monkeypatch.setattr(batches, "is_broadcast", lambda claimed_df: few_claims)
    with stopped_at("link_progress", after_marking=True):
        link_run_status(spark, data_dir, output_dir, batch_size=1, batches_per_commit=2)
    status_df = link_run_status(
        spark, data_dir, output_dir, batch_size=1, batches_per_commit=3
    )
    assert collect_multiset(status_df) == compute_expected_status(
        compute_expected_matches(data_dir, 1)
    )
    assert candidates_per_commit == [[0, 1, 2, 3], [1, 2, 4], []]


def test_independent_bids_are_distributed_across_tasks(spark, monkeypatch):
    original_solve = allocation._solve
    task_counts = []
    monkeypatch.setattr(
        allocation,
        "_solve",
        lambda df: task_counts.append(collect_multiset(df.select("task")))
        or original_solve(df),
    )
    bids_df = spark.range(400).selectExpr(
        "id AS bidder", "id % 200 AS pool", "id AS turn", "1D AS score"
    )
    assignments_df = allocation.allocate(
        bids_df, spark.range(200).selectExpr("id AS pool", "id AS seat")
    )
    assert collect_multiset(assignments_df) == Counter(
        (bidder, bidder, 1.0) for bidder in range(200)
    )
    assert max(task_counts[0].values()) < 100


def test_progress_is_committed_incrementally_by_default(spark, sample_data, tmp_path):
    data_dir = str(sample_data / "sf0.1")
    progress_table = Warehouse(spark, tmp_path).table("link_progress")
    with stopped_at("link_progress", commit=3):
        link_in_batches(spark, data_dir, tmp_path)
    status_rows = collect_multiset(progress_table.read("status"))
    commits = progress_table.commits()
    assert len(status_rows) == 16 and len({row[-1] for row in status_rows}) == 2
    assert (
        progress_table.read("matches").count() == 16_000
        and not progress_table.read("claimed").isEmpty()
    )
    assert link_in_batches(spark, data_dir, tmp_path).count() == 20_000
    assert progress_table.commits()[
        :-1
    ] == commits and not status_rows - collect_multiset(progress_table.read("status"))


def test_long_run_caps_commit_count_by_default(spark, odd_data, tmp_path):
    expected = compute_expected_matches(odd_data, 1)
    assert len(expected) > 10 * BATCHES_PER_COMMIT
    assert collect_multiset(
        link_in_batches(spark, odd_data, tmp_path, batch_size=1)
    ) == Counter(expected)
    assert 1 < len(Warehouse(spark, tmp_path).table("link_progress").commits()) <= 10


def test_large_commit_persists_per_batch_totals_and_restart_resumes_them(
    spark, odd_data, tmp_path
):
    expected = compute_expected_matches(odd_data, 1)
    with stopped_at("link_progress", commit=1, after_marking=True):
        link_run_status(spark, odd_data, tmp_path, batch_size=1)
    status_rows = (
        Warehouse(spark, tmp_path).table("link_progress").read("status").collect()
    )
    assert len(status_rows) == math.ceil(len(expected) / 10) > BATCHES_PER_COMMIT
    assert not any(row.completed for row in status_rows)
    resumed_df = link_run_status(
        spark, odd_data, tmp_path, batch_size=1, batches_per_commit=len(expected)
    )
    assert collect_multiset(resumed_df) == compute_expected_status(expected)


def test_link_next_batch_advances_only_on_success(spark, odd_data, tmp_path):
    confirmed_pairs = [
        row for row in read_rows(odd_data, "pair_reviews") if row["same_book"]
    ]
    processed_ids, claimed_ids = (
        {row[id_col] for row in confirmed_pairs} for id_col in ("l2_id", "l1_id")
    )
    editions = [
        row for row in read_rows(odd_data, "l2_books") if row["id"] not in processed_ids
    ]
    expected = linked_in_batches(
        read_rows(odd_data, "l1_books"), editions, 55, claimed_ids
    )
    first_batch, second_batch = (
        Counter(
            (l2_id, *best_match)
            for l2_id, batch, *best_match in expected
            if batch == batch_no
        )
        for batch_no in (1, 2)
    )

    assert (
        collect_multiset(link_next_batch(spark, odd_data, tmp_path, batch_size=55))
        == first_batch
    )
    with stopped_at("batch_links"):
        link_next_batch(spark, odd_data, tmp_path, batch_size=55)
    assert (
        collect_multiset(link_next_batch(spark, odd_data, tmp_path, batch_size=55))
        == second_batch
    )
    assert (
        collect_multiset(
            Warehouse(spark, tmp_path).table("batch_links").read("matches")
        )
        == first_batch + second_batch
    )
