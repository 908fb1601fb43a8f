"""Corpus pipeline stages. Each takes ``(spark, docs, data_dir)``, runs an operator and applies its results.

Every stage except mixing returns the same columns as its input, whatever their names. See the underlying
operator for how a stage handles null, empty and duplicate rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, when

from shelfweld.llm import (
    decontamination,
    jaccard_join,
    mixing,
    quality_rules,
    suffix_dedup,
)
from shelfweld.llm.jobs import read_corpus_table
from shelfweld.llm.steps import stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source with a high failure rate."""
    return quality_rules.drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return jaccard_join.deduplicate_by_group(
        docs, jaccard_join.group_near_duplicates(docs)
    )


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove long repeated substrings and update ``n_chars``. Drop documents whose entire text is removed."""
    deduplicated = suffix_dedup.remove_repeated_substrings(docs).filter(
        "n_removed = 0 OR n_removed < n_bytes"
    )
    updated_doc = col("document").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    return deduplicated.select(
        inline(
            array(when(col("n_removed") > 0, updated_doc).otherwise(col("document")))
        )
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    matches = decontamination.find_benchmark_items(
        docs, read_corpus_table("benchmark", spark, data_dir)
    )
    return decontamination.drop_contaminated(docs, matches)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Resample into training order, preserving the row count and weighting sources by the square root of their size.

    Adds ``position``, ``slot`` and ``epoch``, replacing any existing columns with those names.
    """
    added_cols = ("position", "slot", "epoch")
    mixed = mixing.mix_sources(docs.drop(*added_cols))
    return mixed.orderBy("position").select("document.*", *added_cols)


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read back for the next stage."""
    docs = read_corpus_table("documents", spark, data_dir)
    for _, stage in stages:
        docs = stored(partial(stage, spark))(docs, data_dir)
    return docs
