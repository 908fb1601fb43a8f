"""Supervised quality classifier: gradient-boosted trees over document-level text statistics.

The texts are read once and never shuffled. The trees are fitted on the statistics of a bounded sample of the
labelled documents, and are serialized to the tasks as a few kilobytes of arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, xxhash64

from shelfweld.llm.arrays import from_list_array, to_list_array
from shelfweld.llm.boosting import Booster, TreeEnsemble
from shelfweld.llm.steps import select_id_and_text, store, stored
from shelfweld.llm.text_statistics import compute_text_statistics
from shelfweld.llm.texts import Columns, TextBatch, map_texts

# The features are the word count and these (numerator, denominator) ratios.
RATIOS = (
    ("word_chars", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_symbols", "n_words"),
    ("n_stops", "n_words"),
    ("n_commas", "n_words"),
    ("n_exclamations", "n_words"),
    ("n_upper", "word_chars"),
    ("n_lower", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_non_ascii", "word_chars"),
    ("n_words", "n_lines"),
    ("n_dup_lines", "n_lines"),
    ("n_sentence_lines", "n_lines"),
)
N_FEATURES = 1 + len(RATIOS)


@stored
def document_features(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id, features`` per input row, including duplicates and null ids. Null text is treated as empty."""

    def extract_features(rows: pa.RecordBatch, texts: TextBatch) -> Columns:
        counts = compute_text_statistics(texts)
        ratios = [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in RATIOS
        ]
        features = np.column_stack([counts["n_words"], *ratios]).astype(np.float32)
        return {
            "doc_id": rows["doc_id"],
            "features": to_list_array(features.ravel(), np.full(len(rows), N_FEATURES)),
        }

    return map_texts(
        select_id_and_text(docs, id_col, text_col),
        extract_features,
        "doc_id long, features array<float>",
    )


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = 50_000,
    booster: Booster | None = None,
) -> TreeEnsemble:
    """Fit the model on at most ``max_training_rows`` labelled documents, sampled by lowest id hash.

    ``labels`` has ``doc_id`` and a label of 0 or 1; other values, including null, are ignored. Multiple labels for
    one document are averaged. If there are no labelled documents, the model always predicts 0.5.
    """
    valid_labels = labels.select(
        "doc_id", labels[label_col].cast("double").alias("label")
    ).filter("label IN (0, 1)")
    examples = store(
        features.join(
            valid_labels.groupBy("doc_id").agg(avg("label").alias("label")), "doc_id"
        )
    )
    # Downsample first to keep the final top-k small regardless of the number of partitions.
    sample_fraction = (2 * max_training_rows + 100) / max(examples.count(), 1)
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    sample = (
        examples.filter(sample_key <= sample_fraction)
        .orderBy(sample_key, "features")
        .limit(max_training_rows)
        .toArrow()
    )
    return (booster or Booster()).fit(
        _to_feature_matrix(sample["features"]), sample["label"].to_numpy()
    )


def score_quality(features: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the probability of label 1) for every row of ``document_features``."""
    predict = arrow_udf(
        lambda vectors: pa.array(model.predict(_to_feature_matrix(vectors))), "double"
    )
    return features.select("doc_id", predict("features").alias("score"))


def _to_feature_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_list_array(vectors)[0].reshape(-1, N_FEATURES).astype(np.float64)
