import hashlib
import random
from collections import Counter

import pytest

from shelfweld.llm import jobs
from shelfweld.llm.substring_dedup import DIFFERENCE_COVERS, remove_seen_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    count_rows_by_columns,
)


def assert_matches_brute_force(spark, rows, window):
    result_df = remove_seen_passages(create_documents_df(spark, rows), window)
    actual = count_rows_by_columns(
        result_df, "doc_id", "n_words", "n_removed", "spans", "kept_text"
    )
    assert actual == Counter(brute_force.remove_duplicate_passages(rows, window))
    return actual


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_covers_generate_every_residue(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_handles_edge_case_rows(spark):
    assert_matches_brute_force(spark, make_edge_case_rows(), 50)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 50)


def test_removes_window_length_passages_at_every_alignment_but_keeps_shorter_ones(
    spark, everything_hot
):
    rows = []
    for offset in range(62):
        passage = generate_text(f"passage {offset}", 50 - offset % 2)
        rows += [
            (offset, f"{generate_text(offset, 5)} a {passage} b"),
            (100 + offset, f"c{offset} " * offset + passage),
        ]
    actual = assert_matches_brute_force(spark, rows, 50)
    assert {doc_id for doc_id, _, n_removed, *_ in actual if n_removed} == set(
        range(100, 162, 2)
    )


@pytest.mark.parametrize("window", [1, 5, 12])
def test_matches_brute_force_on_a_two_word_vocabulary(spark, everything_hot, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in rng.sample(range(99), 40)
    ]
    assert_matches_brute_force(spark, rows, window)


def test_job_matches_brute_force_on_sample_data(spark, sample_folder, sample_texts):
    expected = [
        (doc_id, n_words, n_removed, hashlib.sha256(kept_text.encode()).hexdigest())
        for doc_id, n_words, n_removed, _, kept_text in brute_force.remove_duplicate_passages(
            sample_texts, 50
        )
    ]
    assert count_rows_by_columns(jobs.seen_passages(spark, sample_folder)) == Counter(
        expected
    )
