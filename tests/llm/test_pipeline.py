import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from corpus_pipeline import STAGES, run
from shelfweld.llm.steps import store
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    count_rows_by_columns,
)

BENCHMARK_ITEM = generate_text("item", 25)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def iter_stage_outputs(spark, docs_df, data_dir):
    for _, stage in STAGES:
        docs_df = store(stage(spark, docs_df, data_dir))
        yield docs_df


def test_each_stage_removes_its_target_documents(spark, data_dir):
    passage = generate_text("passage", 60)
    texts = {
        1: generate_text(1, 200),
        2: "junk",
        3: generate_text(1, 200),
        4: apply_random_edits(generate_text(1, 200), 0, 2),
        5: f"{generate_text(5, 90)}X{passage}",
        6: f"{passage}Y{generate_text(6, 90)}",
        7: passage,
        8: f"{generate_text(8, 500)} {BENCHMARK_ITEM}",
    }
    docs_df = create_documents_df(spark, list(texts.items())).withColumn(
        "n_chars", length("text").cast("long")
    )
    *filtered_dfs, mix_df = iter_stage_outputs(spark, docs_df, data_dir)
    doc_ids_by_stage = [
        sorted(row.doc_id for row in df.collect()) for df in filtered_dfs
    ]
    assert doc_ids_by_stage == [
        [1, 3, 4, 5, 6, 7, 8],
        [1, 5, 6, 7, 8],
        [1, 5, 6, 8],
        [1, 5, 6],
    ]
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    expected = {
        1: texts[1],
        5: f"{generate_text(5, 90)}X",
        6: f"Y{generate_text(6, 90)}",
    }
    assert sorted(count_rows_by_columns(mix_df, "doc_id", "text", "n_chars")) == [
        (*row, len(row[1])) for row in expected.items()
    ]
    assert sorted(count_rows_by_columns(mix_df, "position")) == [(0,), (1,), (2,)]


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_case_rows(spark, data_dir, name, stage):
    docs_df = create_documents_df(
        spark,
        [
            (*row, None if index % 3 else "web")
            for index, row in enumerate(make_edge_case_rows())
        ],
    )
    result_df = stage(spark, docs_df, data_dir)
    assert set(docs_df.columns) <= set(result_df.columns)
    assert (2**62, generate_text(6, 60), "mine", "mine") in count_rows_by_columns(
        result_df, "doc_id", "text", "version", "document"
    )


def test_handles_empty_corpus(spark, data_dir):
    create_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert run(spark, data_dir).collect() == []


def test_removes_benchmark_items_and_near_duplicates_from_sample_data(
    spark, sample_folder, sample_texts
):
    mix_df = run(spark, sample_folder)
    rows = list(count_rows_by_columns(mix_df, "doc_id", "text"))
    items = list(
        count_rows_by_columns(spark.read.parquet(f"{sample_folder}/benchmark.parquet"))
    )
    assert len(rows) > len(sample_texts) / 2
    assert not any(brute_force.find_contained_items(rows, items, 0.5))
    assert all(
        doc_id == component_id
        for doc_id, _, component_id in brute_force.find_near_duplicate_groups(rows)
    )
