"""Jobs that run the corpus operators with production parameters on full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    expr,
    sha2,
    size,
)

from shelfweld.llm import (
    decontamination,
    jaccard_join,
    language_model,
    licenses,
    mixing,
    quality_classifier,
    quality_rules,
    substring_dedup,
    suffix_dedup,
    url_filter,
)
from shelfweld.llm.url_filter import UrlRule
from shelfweld.sources.tables import table_path

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_corpus_table(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.3,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Train a text classifier on ``labels.quality`` and score every document.

    A fifth of the ids are ``held_out``: their labels are excluded from training so they can be used for evaluation.
    """
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    features = quality_classifier.document_features(
        read_corpus_table("documents", spark, data_dir)
    )
    labels = read_corpus_table("labels", spark, data_dir).filter(~held_out)
    model = quality_classifier.fit_quality_model(
        features, labels, max_training_rows=max_training_rows
    )
    scores = quality_classifier.score_quality(features, model)
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses mentioned in each document, with phrase match positions for the three most common licenses."""
    return licenses.scan_licenses(
        read_corpus_table("documents", spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(licenses.distinct_labels(col("base")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using ``URL_RULES``, falling back to the host link graph."""
    pages = read_corpus_table("pages", spark, data_dir)
    return url_filter.classify_urls(
        pages, url_filter.extract_host_links(pages), URL_RULES
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    exponent: float = 0.5,
    n_docs: int | None = None,
    read_all: bool = False,
) -> DataFrame:
    """Build a training schedule that weights each source by its size raised to ``exponent``.

    By default the schedule is as long as the corpus, so small sources are upsampled and large ones downsampled.
    With ``read_all`` it continues until every document has been read at least once.
    """
    docs = read_corpus_table("documents", spark, data_dir)
    return mixing.mix_sources(
        docs, exponent=exponent, n_docs=n_docs, read_all=read_all
    ).drop("document")


def host_quality_rules(
    spark: SparkSession, data_dir: str, max_host_rate: float = 0.6
) -> DataFrame:
    """Evaluate each document against the quality rules and the smoothed failure rate of its source.

    ``base_failed`` flags documents that are too short or too repetitive, regardless of other rule failures.
    """
    docs = read_corpus_table("documents", spark, data_dir)
    results = quality_rules.evaluate_documents(docs, max_host_rate=max_host_rate)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = expr(
        "arrays_overlap(failed_rules, array('too_short', 'repeated_passages')) AS base_failed"
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select(
        "doc_id",
        *count_cols,
        base_failed,
        "kept",
        failed_rules,
        "host",
        "host_rate",
        "host_blocked",
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum containment."""
    docs, items = (
        read_corpus_table(name, spark, data_dir) for name in ("documents", "benchmark")
    )
    matches = decontamination.find_benchmark_items(docs, items, threshold)
    return decontamination.flag_contaminated(docs, matches).selectExpr(
        "doc_id",
        "containment > 0 AS contaminated",
        "containment",
        "size(item_ids) AS n_items",
        "array_join(item_ids, ',') AS item_ids",
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    docs = read_corpus_table("documents", spark, data_dir)
    return jaccard_join.group_near_duplicates(docs, threshold).drop("version")


def repeated_strings(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Count the bytes removed from each document as long repeated substrings, and hash the remaining bytes."""
    deduplicated = suffix_dedup.remove_repeated_substrings(
        read_corpus_table("documents", spark, data_dir), min_bytes
    )
    summary_exprs = (
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
    return deduplicated.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def seen_passages(spark: SparkSession, data_dir: str, window: int = 50) -> DataFrame:
    """Count the words removed from each document as passages seen in earlier documents, and hash the remaining text."""
    deduplicated = substring_dedup.remove_seen_passages(
        read_corpus_table("documents", spark, data_dir), window
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def backoff_scores(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Score each document with a stupid-backoff language model trained on all other documents (leave-one-out)."""
    return language_model.score_documents(
        read_corpus_table("documents", spark, data_dir), order=order
    )
