import hashlib
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfweld.llm import jobs, suffix_dedup
from shelfweld.llm.suffix_array import build_suffix_arrays
from shelfweld.llm.suffix_dedup import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    count_rows_by_columns,
)


def assert_matches_brute_force(spark, rows, min_bytes):
    actual = count_rows_by_columns(
        remove_repeated_substrings(create_documents_df(spark, rows), min_bytes),
        "doc_id",
        "spans",
        "kept_bytes",
    )
    assert actual == Counter(brute_force.without_repeats(rows, min_bytes))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab", max_size=60).map(str.encode), max_size=5
    )
)
def test_suffix_arrays_equal_sorted_suffixes(strings):
    starts = accumulate(map(len, strings), initial=0)
    expected = [
        start + offset
        for start, string in zip(starts, strings, strict=False)
        for _, offset in sorted(
            (string[offset:], offset) for offset in range(len(string))
        )
    ]
    data = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.array([*map(len, strings)], np.int64)
    assert build_suffix_arrays(data, sizes).tolist() == expected


def test_handles_edge_case_rows(spark):
    assert_matches_brute_force(
        spark, [*make_edge_case_rows(), (200, "é" * 100_000)], 200
    )


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 200)


def test_handles_a_span_that_splits_a_multibyte_character(spark):
    rows = [(1, "x-1234é y"), (2, "z+1234è!"), (3, "234")]
    result_df = remove_repeated_substrings(create_documents_df(spark, rows), 4)
    assert sorted(
        count_rows_by_columns(
            result_df,
            "doc_id",
            "n_bytes",
            "n_removed",
            "spans",
            "kept_bytes",
            "kept_text",
        )
    ) == [
        (1, 10, 5, ((2, 7),), b"x-\xa9 y", "x- y"),
        (2, 9, 5, ((2, 7),), b"z+\xa8!", "z+!"),
        (3, 3, 0, (), b"234", "234"),
    ]


@pytest.mark.parametrize("min_bytes", [1, 13])
def test_matches_brute_force_on_a_two_letter_alphabet(spark, everything_hot, min_bytes):
    rng = random.Random(min_bytes)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(200))))
        for doc_id in range(40)
    ]
    assert_matches_brute_force(spark, [*rows, (40, "acab")], min_bytes)


def test_deduplicates_a_passage_whose_contexts_exceed_the_shard_size(
    spark, everything_hot, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "MAX_SHARD_BYTES", 2000)
    passage = generate_text("shared", 26)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id % 23, 9)} {passage} {generate_text(-doc_id % 31, 9)}",
        )
        for doc_id in range(40)
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_job_matches_brute_force_on_sample_data(spark, sample_folder, sample_texts):
    n_bytes_by_doc = {doc_id: len(text.encode()) for doc_id, text in sample_texts}
    expected = [
        (
            doc_id,
            n_bytes_by_doc[doc_id],
            n_bytes_by_doc[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force.without_repeats(sample_texts, 200)
    ]
    assert count_rows_by_columns(
        jobs.repeated_strings(spark, sample_folder)
    ) == Counter(expected)
