"""Build a training mix from raw documents: filter, deduplicate, decontaminate and interleave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfweld.llm import stages

STAGES = [
    ("quality_rules", stages.apply_quality_rules),
    ("ngram_jaccard_join", stages.drop_near_duplicates),
    ("suffix_array_dedup", stages.cut_repeated_strings),
    ("benchmark_decontamination", stages.drop_benchmark_leaks),
    ("source_mixing", stages.mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``, which must also contain ``benchmark``."""
    return stages.run_stages(spark, sf_dir, STAGES)
