from collections import Counter
from fractions import Fraction

import pytest

from shelfweld.llm import jobs, mixing
from shelfweld.llm.mixing import mix_sources
from tests.llm.corpora import create_documents_df, count_rows_by_columns


def create_corpus_df(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return create_documents_df(
        spark, [(doc_id, "text", source) for doc_id, source in enumerate(sources)]
    )


def assert_balanced_mix(mix_df, weights, block_docs):
    """Assert that positions are contiguous and each source is less than one block from its target after every slot."""
    rows = sorted(mix_df.collect())
    assert [row.position for row in rows] == list(range(len(rows)))
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert all(row.source == rows[row.slot * block_docs].source for row in rows)
    block_counts = Counter()
    for n_slots, row in enumerate(rows[::block_docs], 1):
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[source] - weight * n_slots) < 1
            for source, weight in weights.items()
        )
    return rows


def test_dominant_source_stays_on_target_and_small_sources_repeat_across_epochs(spark):
    # Ordering by deadline alone, without release times, would schedule the dominant source many blocks too early.
    percents = {"heavy": 61, "mid": 19} | {f"light{index}": 2 for index in range(10)}
    docs_df = create_corpus_df(
        spark, dict.fromkeys(percents, 7) | {"heavy": 900, "unnamed": 5, None: 5}
    )
    mix_df = mix_sources(docs_df, percents | {"absent": 50}, n_docs=1000, block_docs=3)
    rows = assert_balanced_mix(
        mix_df,
        {source: Fraction(percent, 100) for source, percent in percents.items()},
        3,
    )
    assert len(rows) == len({(row.doc_id, row.epoch) for row in rows}) == 1000
    assert {row.source for row in rows} == percents.keys()
    assert [row.epoch for row in rows if row.source == "mid"][:21] == [0] * 7 + [
        1
    ] * 7 + [2] * 7
    assert {row.epoch for row in rows if row.source == "heavy"} == {0}


def test_order_depends_on_seed_and_not_on_partitioning(spark):
    docs_df = create_corpus_df(spark, {"a": 90, "b": 10})
    baseline, repartitioned, reseeded = (
        count_rows_by_columns(
            mix_sources(df, seed=seed), "position", "doc_id", "target_weight"
        )
        for df, seed in ((docs_df, 1), (docs_df.repartition(5), 1), (docs_df, 2))
    )
    assert baseline == repartitioned != reseeded
    assert {weight for *_, weight in baseline} == {0.75, 0.25}


def test_sources_below_the_resolution_are_pooled(spark):
    docs_df = create_corpus_df(
        spark, {"big": 60} | {f"tiny{index}": 1 for index in range(40)}
    )
    mix_df = mix_sources(docs_df, exponent=1, block_docs=1, resolution=10)
    assert count_rows_by_columns(mix_df, "doc_id") == count_rows_by_columns(
        docs_df, "doc_id"
    )
    assert mix_df.filter("position < 10 AND source = 'big'").count() == 6


def test_pooled_sources_are_sampled_by_weight_not_size(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_HOT_KEYS", 5)
    weights = {f"site{index}": 1 + 2 * (index % 2) for index in range(50)} | {
        "big": 100
    }
    docs_df = create_corpus_df(
        spark, {source: 30 if weight == 1 else 2 for source, weight in weights.items()}
    )
    rows = sorted(mix_sources(docs_df, weights, n_docs=2000, resolution=10).collect())
    assert [row.position for row in rows] == list(range(2000))
    assert len({(row.doc_id, row.epoch) for row in rows}) == 2000
    source_counts = Counter()
    for n_rows, row in enumerate(rows, 1):
        source_counts[row.source] += 1
        assert row.target_weight == pytest.approx(weights[row.source] / 200)
        assert all(
            abs(source_counts[source] - weight / 200 * n_rows) < 4
            for source, weight in weights.items()
        )


def test_single_source_far_below_the_resolution_meets_its_target_weight(spark):
    weights = {"web": 79, "books": 20, "poems": 1}
    mix_df = mix_sources(
        create_corpus_df(spark, dict.fromkeys(weights, 9)),
        weights,
        n_docs=4000,
        resolution=19,
    )
    source_counts = count_rows_by_columns(mix_df, "source")
    assert [source_counts[source,] for source in weights] == pytest.approx(
        [3160, 800, 40], abs=4
    )


@pytest.mark.parametrize("resolution", [1000, 4])
def test_read_all_preserves_weights_and_stops_once_every_document_is_read(
    spark, resolution
):
    weights = {
        "web": Fraction(7, 10),
        "books": Fraction(2, 10),
        "poems": Fraction(1, 10),
    }
    docs_df = create_corpus_df(spark, {"web": 20, "books": 5, "poems": 75})
    mix_df = mix_sources(docs_df, weights, resolution=resolution, read_all=True)
    rows = (
        assert_balanced_mix(mix_df, weights, 4)
        if resolution == 1000
        else sorted(mix_df.collect())
    )
    assert [row.position for row in rows] == list(range(len(rows)))
    assert sorted(row.doc_id for row in rows if row.epoch == 0) == list(range(100))
    assert rows[-1].epoch == 0
    with pytest.raises(ValueError, match="not both"):
        mix_sources(docs_df, n_docs=10, read_all=True)


def test_handles_edge_case_rows_and_empty_mixes(spark):
    rows = [(1, None, None), (1, None, None), (None, "", "a"), (2, "x" * 100_000, "a")]
    docs_df = create_documents_df(spark, rows)
    assert count_rows_by_columns(
        mix_sources(docs_df, block_docs=1), "document.*"
    ) == count_rows_by_columns(docs_df)
    assert mix_sources(docs_df, {"absent": 1}).collect() == []
    assert mix_sources(create_documents_df(spark, [])).collect() == []


def test_job_produces_a_balanced_mix_on_sample_data(spark, sample_folder, sample_texts):
    mix_df = jobs.source_mix(spark, sample_folder)
    weights = dict(count_rows_by_columns(mix_df, "source", "target_weight").keys())
    assert sum(weights.values()) == pytest.approx(1)
    assert len(assert_balanced_mix(mix_df, weights, 4)) == len(sample_texts)
