import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfweld.llm import jaccard_join, jobs
from shelfweld.llm.jaccard_join import group_near_duplicates, deduplicate_by_group
from shelfweld.llm.partenum import PartEnum
from shelfweld.operators.components import connected_components
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_texts,
    generate_text,
    count_rows_by_columns,
)
from tests.support import create_df

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


@settings(max_examples=500, deadline=None, database=None)
@given(st.sampled_from([50, 75, 90, 100]), st.integers(1, 200), st.integers(0, 2**32))
def test_sets_at_the_jaccard_threshold_share_a_signature(percent, n_common, seed):
    rng = np.random.default_rng(seed)
    n_left, n_right, n_left_unique, n_right_unique = rng.multinomial(
        n_common * (100 - percent) // percent, rng.dirichlet([0.3] * 4)
    )
    elements = rng.integers(0, 2**64, n_left + n_common + n_right, np.uint64)
    frequencies = rng.integers(2, 5, len(elements))
    element_indices = np.r_[0 : n_left + n_common, n_left : len(elements)]
    n_shared = np.array([n_left, n_right]) + n_common
    sizes = n_shared + [n_left_unique, n_right_unique]
    set_indices, signatures = PartEnum(Fraction(percent, 100)).sign(
        sizes, n_shared, elements[element_indices], frequencies[element_indices]
    )
    assert set(signatures[set_indices == 0]) & set(signatures[set_indices == 1])


def test_handles_edge_case_rows(spark):
    duplicate_rows = [(100, generate_text("twice", 90))] * 2
    docs_df = create_documents_df(
        spark,
        [
            *make_edge_case_texts(),
            *duplicate_rows,
            (101, generate_text(8, 44)),
            (101, generate_text(9, 44)),
            (None, "one"),
        ],
    )
    groups_df = group_near_duplicates(docs_df)
    expected = [
        *brute_force.find_near_duplicate_groups(
            [*make_edge_case_texts(), *duplicate_rows]
        ),
        (101, 40, 101),
    ]
    assert count_rows_by_columns(groups_df, *RESULT_COLUMNS) == Counter(expected)
    deduplicated_df = deduplicate_by_group(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_rows_by_columns(deduplicated_df, "doc_id") == Counter(
        {(None,), *((component_id,) for *_, component_id in expected)}
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_groups_dense_clusters_transitive_chains_and_pairs_at_the_threshold(
    spark, everything_hot, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 16)
    chain_words = generate_text("chain", 300).split()
    boundary_words = generate_text("edge", 21).split()
    cluster_texts = [
        apply_random_edits(
            apply_random_edits(generate_text("base", 90), seed % 12, 2), seed, seed % 4
        )
        for seed in range(150)
    ]
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)
    ]
    boundary_texts = [
        " ".join(boundary_words[:16]),
        " ".join(boundary_words[:20]),
        " ".join(boundary_words[5:]),
    ]
    rows = list(enumerate(boundary_texts + cluster_texts + chain_texts[::-1]))
    actual = count_rows_by_columns(
        group_near_duplicates(create_documents_df(spark, rows)), *RESULT_COLUMNS
    )
    assert actual == Counter(brute_force.find_near_duplicate_groups(rows))
    assert {(0, 12, 0), (1, 16, 0), (2, 12, 2)} <= set(actual)


def test_large_clusters_avoid_all_pairs_comparison(spark, monkeypatch):
    n_comparisons = spark.sparkContext.accumulator(0)
    original_overlaps = jaccard_join._overlaps

    def spy_on_overlaps(left, right):
        n_comparisons.add(len(left) * len(right))
        return original_overlaps(left, right)

    def generate_templated_text(seed):
        rng = random.Random(seed)
        words = generate_text("form", 120).split()
        for index in rng.sample(range(4, 116, 5), 3):
            words[index] = f"choice{rng.randrange(3)}"
        return " ".join(words)

    monkeypatch.setattr(jaccard_join, "_overlaps", spy_on_overlaps)
    monkeypatch.setattr(jaccard_join, "CROWD_SETS", 20)
    similar_texts = [
        apply_random_edits(
            f"{generate_text('stem', 130)} {generate_text(seed % 3, 70)}", seed, 2
        )
        for seed in range(600)
    ]
    rows = list(
        enumerate(
            similar_texts + [generate_templated_text(seed) for seed in range(600)]
        )
    )
    actual = count_rows_by_columns(
        group_near_duplicates(create_documents_df(spark, rows)), *RESULT_COLUMNS
    )
    assert actual == Counter(brute_force.find_near_duplicate_groups(rows))
    assert n_comparisons.value < len(rows) ** 2 / 20


def test_finds_bridge_edges_into_and_between_large_clusters(
    spark, everything_hot, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "CROWD_SETS", 2)
    # Each set holds 20 consecutive integers, so two sets match when their starts differ by at most 2.
    starts_by_cluster = {
        1: [0, 2, 4],
        2: [6, 8, 10],
        3: [12],
        4: [15, 17, 19],
        5: [40],
        6: [42],
        7: [60],
    }
    rows = [
        (start + 100, cluster_id, start)
        for cluster_id, starts in starts_by_cluster.items()
        for start in starts
    ]
    clustered_df = create_df(
        spark, rows, "set_id bigint, family bigint, start bigint"
    ).selectExpr(
        *(
            "*",
            "99L AS leader",
            "false AS is_linked",
            "20L AS size",
            "20L AS n_shared",
            "-start AS typicality",
        ),
        "sequence(start, start + 19) AS shingles",
    )
    members_df = clustered_df.select(
        "leader", "set_id", "is_linked", "size", "n_shared", "typicality"
    )
    sets_df = clustered_df.select("set_id", "size", "typicality", "shingles")
    bridge_edges_df = jaccard_join._find_bridge_edges(
        members_df, clustered_df.select("set_id", "family"), sets_df, Fraction(3, 4)
    )
    assert dict(connected_components(bridge_edges_df).collect()) == {
        1: 1,
        2: 1,
        3: 1,
        5: 5,
        6: 5,
    }


@pytest.mark.parametrize(("percent", "crowd_sets"), [(60, 200), (60, 1), (75, 200)])
def test_matches_brute_force_on_small_sets_from_a_small_vocabulary(
    spark, monkeypatch, percent, crowd_sets
):
    monkeypatch.setattr(jaccard_join, "CROWD_SETS", crowd_sets)
    rng = random.Random(percent)
    rows = [
        (doc_id, " ".join(rng.choices("abcdefghijklmnopqr", k=rng.randrange(11))))
        for doc_id in range(250)
    ]
    groups_df = group_near_duplicates(
        create_documents_df(spark, rows), percent / 100, shingle_words=1
    )
    assert count_rows_by_columns(groups_df, *RESULT_COLUMNS) == Counter(
        brute_force.find_near_duplicate_groups(rows, percent, 1)
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_folder, sample_texts):
    expected = brute_force.find_near_duplicate_groups(sample_texts)
    assert count_rows_by_columns(
        jobs.near_duplicate_groups(spark, sample_folder)
    ) == Counter(expected)
