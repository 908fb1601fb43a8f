import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfweld.llm import jobs
from shelfweld.llm.boosting import Booster
from shelfweld.llm.quality_classifier import (
    document_features,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    count_rows_by_columns,
)
from tests.support import create_df, read_rows


def create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id bigint, quality int")


def test_booster_learns_a_nonlinear_boundary_and_predictions_match_tree_traversal():
    points = np.random.default_rng(0).normal(size=(4000, 3))
    in_ring = (np.abs(np.hypot(points[:, 0], points[:, 1]) - 1.2) < 0.45).astype(float)
    model = Booster().fit(points[:3000], in_ring[:3000])
    assert np.mean((model.predict(points[3000:]) > 0.5) == in_ring[3000:]) > 0.93

    def traverse_tree(point, split_features, thresholds, leaf_values, node=0):
        while node < len(split_features):
            node = 2 * node + (
                2 if point[split_features[node]] > thresholds[node] else 1
            )
        return leaf_values[node - len(split_features)]

    trees = list(zip(model.feature, model.threshold, model.leaf, strict=True))
    log_odds = np.array(
        [
            model.bias + sum(traverse_tree(point, *tree) for tree in trees)
            for point in points[:50]
        ]
    )
    assert model.predict(points[:50]) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_handles_edge_case_rows_and_labels(spark):
    features_df = document_features(create_documents_df(spark, make_edge_case_rows()))
    labels = [
        (doc_id, int(len(text or "") > 100)) for doc_id, text in make_edge_case_rows()
    ] + [(100, 0), (101, None), (102, 7)]
    scores = score_quality(
        features_df,
        fit_quality_model(
            features_df, create_labels_df(spark, labels), max_training_rows=20
        ),
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scores)


def test_handles_empty_label_and_document_inputs(spark):
    features_df = document_features(
        create_documents_df(spark, [(1, None), (2, "some words")])
    )
    model = fit_quality_model(features_df, create_labels_df(spark, []))
    assert sorted(count_rows_by_columns(score_quality(features_df, model))) == [
        (1, 0.5),
        (2, 0.5),
    ]
    assert (
        score_quality(
            document_features(create_documents_df(spark, [])), model
        ).collect()
        == []
    )


def test_job_is_accurate_on_held_out_data_without_label_leakage(
    spark, sample_folder, tmp_path
):
    scores_df = jobs.quality_scores(spark, sample_folder)
    predictions = {
        row.doc_id: row.predicted for row in scores_df.filter("held_out").collect()
    }
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions)
    labels = read_rows(sample_folder, "labels")
    assert (
        np.mean(
            [
                predictions[row["doc_id"]] == row["quality"]
                for row in labels
                if row["doc_id"] in predictions
            ]
        )
        > 0.95
    )

    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in predictions)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_folder}/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    assert count_rows_by_columns(
        jobs.quality_scores(spark, str(tmp_path))
    ) == count_rows_by_columns(scores_df)
