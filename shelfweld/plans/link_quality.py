"""Diagnostic jobs for tuning and evaluating the record linkage rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, contains, expr

from shelfweld.functions.similarity import (
    soundex_agreement,
    soundex_code,
    trigram_similarity,
)
from shelfweld.functions.text import alnum_key, contains_like
from shelfweld.operators import link_reports
from shelfweld.operators.cascade import MatchCascade
from shelfweld.operators.joins import TITLE_KEYS, profile_join_keys
from shelfweld.operators.sizing import repartition_for_parallelism
from shelfweld.operators.skew import lookup_join
from shelfweld.operators.updates import flag_members, union_with_label
from shelfweld.plans.inputs import read_catalogs
from shelfweld.sources.scratch import materialize
from shelfweld.sources.tables import read_table


def with_titles_and_authors(pairs: DataFrame, data_dir: str) -> DataFrame:
    """Inner join the pairs to both catalogs to add ``title, authors, book_title, book_author``."""
    books, editions = read_catalogs(pairs.sparkSession, data_dir)
    enriched = link_reports.join_pair_records(
        pairs, books.select("id", "title", "authors"), editions.drop("isbn")
    )
    # Use small partitions: a pair takes only a few bytes, but its string comparisons are expensive.
    return repartition_for_parallelism(
        enriched, *pairs.columns, sized_by=pairs, bytes_per_task=8 << 10
    )


def title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three normalized title keys for every book and edition."""

    def select_title_keys(source: DataFrame, title_col: str) -> DataFrame:
        kinds = ("alnum", "lower_trim", "no_punct")
        return source.select(
            "id", *(TITLE_KEYS[kind](title_col).alias(f"key_{kind}") for kind in kinds)
        )

    books, editions = read_catalogs(spark, data_dir)
    return union_with_label(
        "source",
        {
            "l1": select_title_keys(books, "title"),
            "l2": select_title_keys(editions, "book_title"),
        },
    )


def title_key_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and books matched when each title normalization is used as the join key."""
    books, editions = read_catalogs(spark, data_dir)
    titles = repartition_for_parallelism(
        books.select("id", "title"), "id"
    ), repartition_for_parallelism(editions.select("id", "book_title"), "id")
    report = profile_join_keys(*titles, "title", "book_title", TITLE_KEYS)
    return report.withColumnsRenamed({"left_rows": "l1_rows", "right_rows": "l2_rows"})


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs and linked books at title similarity thresholds from 0.80 to 0.95."""
    return link_reports.sweep_thresholds(
        *read_catalogs(spark, data_dir), percents=(80, 85, 90, 95)
    )


def linkage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts for each linkage stage and author rule, from exact matches to unmatched books."""
    cascade = MatchCascade(*read_catalogs(spark, data_dir), carry=["isbn"])
    return link_reports.match_funnel(cascade, read_table(spark, data_dir, "l2_ratings"))


def lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records dropped from the merged catalog because none of their pairs is verified."""
    cascade = MatchCascade(
        *read_catalogs(spark, data_dir), carry=["title", "book_title", "isbn"]
    )
    books = link_reports.unverified_records(cascade, cascade.left)
    editions = materialize(link_reports.unverified_records(cascade, cascade.right))
    with_rating_counts = lookup_join(
        editions,
        read_table(spark, data_dir, "l2_ratings").groupBy("isbn").count(),
        ["isbn"],
        "left",
    )
    dropped_by_source = {
        "l1": books.selectExpr("l1_id AS id", "title", "n_pairs", "best_sim"),
        "l2": with_rating_counts.selectExpr(
            "l2_id AS id",
            "book_title AS title",
            "n_pairs",
            "best_sim",
            "count AS n_ratings",
        ),
    }
    return union_with_label("source", dropped_by_source).fillna(0, "n_ratings")


def author_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fuzzy pairs that pass the author similarity rule but fail the containment rule."""
    books, editions = read_catalogs(spark, data_dir)
    pairs = materialize(link_reports.rule_disagreements(MatchCascade(books, editions)))
    enriched = link_reports.join_pair_records(
        pairs, books.select("id", "title", "authors"), editions
    )
    return enriched.select(
        "l1_id",
        "l2_id",
        "title",
        "book_title",
        "isbn",
        "authors",
        "book_author",
        "author_sim",
    )


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the manually reviewed pairs by trigram similarity of titles and authors and by author containment."""
    return _read_reviewed_pairs(spark, data_dir).select(
        "l1_id",
        "l2_id",
        trigram_similarity("title", "book_title").alias("title_sim"),
        trigram_similarity(alnum_key("title"), alnum_key("book_title")).alias(
            "title_key_sim"
        ),
        trigram_similarity("authors", "book_author").alias("author_sim"),
        trigram_similarity(alnum_key("authors"), alnum_key("book_author")).alias(
            "author_key_sim"
        ),
        contains_like("authors", "book_author").alias("contained"),
    )


def soundex_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the authors of the manually reviewed pairs by Soundex agreement, from 0 to 4."""
    soundex_codes = _read_reviewed_pairs(spark, data_dir).select(
        "l1_id",
        "l2_id",
        soundex_code("authors").alias("l1_code"),
        soundex_code("book_author").alias("l2_code"),
    )
    return soundex_codes.withColumn(
        "agreement", soundex_agreement("l1_code", "l2_code")
    )


def link_rule_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Measure precision and recall of the matching rules against the manually labeled pairs."""
    labeled_pairs = read_table(spark, data_dir, "pair_reviews").filter(
        "same_book IS NOT NULL"
    )
    keys = {
        f"{column}_key": alnum_key(column)
        for column in ("title", "book_title", "authors", "book_author")
    }
    similar_title = trigram_similarity("title_key", "book_title_key") > threshold
    author_keys = "authors_key", "book_author_key"
    author_verified = contains(*author_keys) | (
        trigram_similarity(*author_keys) > threshold
    )
    pairs = (
        with_titles_and_authors(labeled_pairs, data_dir)
        .withColumns(keys)
        .withColumn("similar_title", similar_title)
    )
    rules = {
        "exact": expr("title_key = book_title_key")
        & contains_like("authors", "book_author"),
        "similar_title": col("similar_title"),
        "similar_title_and_author": col("similar_title") & author_verified,
    }
    return link_reports.evaluate_rules(pairs, "same_book", rules)


def flag_matched_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the books and editions that appear in a confirmed pair."""
    confirmed = read_table(spark, data_dir, "pair_reviews").filter("same_book")
    flagged = {
        side: flag_members(
            source.select("id"),
            confirmed.selectExpr(f"{side}_id AS id"),
            ["id"],
            "matched",
        )
        for side, source in zip(
            ("l1", "l2"), read_catalogs(spark, data_dir), strict=True
        )
    }
    return union_with_label("source", flagged)


def _read_reviewed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = (
        read_table(spark, data_dir, "pair_reviews").select("l1_id", "l2_id").distinct()
    )
    return with_titles_and_authors(pairs, data_dir)
