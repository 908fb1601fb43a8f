import math
import random

import pytest

from shelfweld.llm import jobs, language_model
from shelfweld.llm.language_model import count_ngrams, score_documents
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, make_edge_case_rows


def assert_scores(scores_df, expected):
    def sort_scores(rows):
        return sorted(rows, key=lambda row: (repr(row[0]), row[1]))

    actual = sort_scores([(row.doc_id, row.log10_score) for row in scores_df.collect()])
    assert actual == [
        (doc_id, pytest.approx(score)) for doc_id, score in sort_scores(expected)
    ]


def compute_leave_one_out_scores(rows, order):
    counts = brute_force.ngram_counts([text for _, text in rows], order)
    return [
        (
            doc_id,
            brute_force.backoff_score(
                text, counts - brute_force.ngram_counts([text], order), order
            ),
        )
        for doc_id, text in rows
    ]


def test_scores_match_hand_computed_values(spark):
    model = count_ngrams(
        create_documents_df(
            spark, [(1, "the cat sat"), (2, "The cat ran"), (3, "a dog sat")]
        )
    )
    (row,) = score_documents(
        create_documents_df(spark, [(9, "the cat sat dog sat down")]), model
    ).collect()
    word_scores = [2 / 10, 2 / 2, 1 / 2, 0.4**2 * 1 / 10, 0.4 * 1 / 1, 0.4**2 * 1 / 10]
    assert row.log10_score == pytest.approx(math.log10(math.prod(word_scores)))
    assert row.perplexity == pytest.approx(math.prod(word_scores) ** (-1 / 6))
    assert (row.n_words, row.n_backoffs, row.n_unknown) == (6, 5, 1)


def test_handles_edge_case_rows(spark):
    assert_scores(
        score_documents(create_documents_df(spark, make_edge_case_rows())),
        compute_leave_one_out_scores(make_edge_case_rows(), 3),
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_brute_force_across_blocks_and_partitions(
    spark, monkeypatch, order
):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 300)
    monkeypatch.setattr(language_model, "GRAMS_PER_PARTITION", 200)
    rng = random.Random(order)
    rows = [
        (doc_id, " ".join(rng.choices("abcdefg", k=rng.randrange(50))))
        for doc_id in range(60)
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert_scores(
            score_documents(create_documents_df(spark, rows), order=order),
            compute_leave_one_out_scores(rows, order),
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_handles_empty_input_and_null_text(spark):
    assert score_documents(create_documents_df(spark, [])).collect() == []
    (row,) = score_documents(create_documents_df(spark, [(1, None)])).collect()
    assert (row.n_words, row.log10_score, row.perplexity) == (0, 0.0, None)


def test_job_scores_every_word_in_sample_data(spark, sample_folder, sample_texts):
    scores_by_doc = {
        row.doc_id: row for row in jobs.backoff_scores(spark, sample_folder).collect()
    }
    assert {doc_id: row.n_words for doc_id, row in scores_by_doc.items()} == {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in sample_texts
    }
    counts = brute_force.ngram_counts([text for _, text in sample_texts], 3)
    for doc_id, text in sample_texts[::400]:
        expected = brute_force.backoff_score(
            text, counts - brute_force.ngram_counts([text], 3), 3
        )
        assert scores_by_doc[doc_id].log10_score == pytest.approx(expected)
