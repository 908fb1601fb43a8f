"""Record linkage reports: match counts per rule, unmatched records and rule quality metrics.

Counts are computed from group sizes, so a title with a million rows on each side takes one multiplication
instead of generating a trillion pairs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when, zeroifnull

from shelfweld.functions.similarity import trigram_similarity
from shelfweld.functions.text import contains_like
from shelfweld.operators import author_rules
from shelfweld.operators.cascade import MatchCascade
from shelfweld.operators.matching import (
    BOOK_LINK_SPEC,
    LinkSpec,
    LinkSource,
    prepare_link_sources,
    link_by_author_rule,
    expand_links_to_rows,
    find_similar_titles,
)
from shelfweld.operators.profiling import aggregate_by_label
from shelfweld.operators.skew import lookup_join
from shelfweld.operators.updates import union_all


def join_pair_records(
    pairs: DataFrame, books: DataFrame, editions: DataFrame
) -> DataFrame:
    """Join pairs to books on ``l1_id`` and editions on ``l2_id``. Pairs with an unknown id are dropped."""
    with_edition = lookup_join(
        pairs, editions.withColumnRenamed("id", "l2_id"), ["l2_id"]
    )
    return lookup_join(
        with_edition, books.withColumnRenamed("id", "l1_id"), ["l1_id"], keys_of=pairs
    )


def match_funnel(cascade: MatchCascade, ratings: DataFrame) -> DataFrame:
    """Return one row with counts of pairs per stage, fuzzy pairs per raw-author rule, and unmatched rows.

    The cascade must include the editions' ``isbn`` column.
    """
    n_pairs = expr("n_left * n_right")
    threshold = cascade.spec.author_threshold
    combined_rule = author_rules.OrRule(
        author_rules.ContainmentRule(), author_rules.SimilarityRule(threshold)
    )
    is_contained = contains_like("l1_author", "l2_author")
    is_similar = trigram_similarity("l1_author", "l2_author") > threshold
    verified_links = cascade.verified_links
    rated_editions = lookup_join(
        cascade.right.rows, ratings.select("isbn").distinct(), ["isbn"], "semi"
    )
    rated_groups = rated_editions.groupBy(*cascade.right.identity).agg(
        count("*").alias("n_right")
    )
    matched_book_counts = verified_links.groupBy(*cascade.right.identity).agg(
        F.sum("n_left").alias("n_left")
    )
    partial_counts = union_all(
        cascade.exact_links.select(n_pairs.alias("exact_pairs")),
        cascade.fuzzy_titles.select(n_pairs.alias("fuzzy_pairs")),
        cascade.fuzzy_links(combined_rule).select(
            when(is_contained, n_pairs).alias("author_contained"),
            when(is_similar, n_pairs).alias("author_similar"),
            when(~is_contained, n_pairs).alias("similar_not_contained"),
        ),
        verified_links.select(n_pairs.alias("verified_pairs")),
        matched_book_counts.join(rated_groups, cascade.right.identity).select(
            n_pairs.alias("verified_rated")
        ),
        *(
            cascade.unpaired_rows(side).select(lit(1).alias(f"{side.name}_only"))
            for side in cascade.sides
        ),
    )
    return partial_counts.agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns)
    ).fillna(0)


def unverified_records(cascade: MatchCascade, side: LinkSource) -> DataFrame:
    """Return rows of ``side`` with candidate pairs but no verified match, adding ``n_pairs`` and ``best_sim``."""
    other_count_col = "n_right" if side is cascade.left else "n_left"
    title_stats = cascade.fuzzy_titles.groupBy(side.key).agg(
        F.sum(other_count_col).alias("n_pairs"), F.max("sim").alias("best_sim")
    )
    unverified_rows = lookup_join(
        side.rows, cascade.verified_links, side.identity, "anti"
    )
    return lookup_join(unverified_rows, title_stats, [side.key], keys_of=side.rows)


def rule_disagreements(cascade: MatchCascade) -> DataFrame:
    """Return ``l1_id, l2_id, author_sim`` for fuzzy pairs whose raw authors match by similarity but not containment."""
    similar_links = cascade.fuzzy_links(
        author_rules.SimilarityRule(cascade.spec.author_threshold)
    )
    disagreements = similar_links.filter(~contains_like("l1_author", "l2_author"))
    scored_links = disagreements.withColumn(
        "author_sim", trigram_similarity("l1_author", "l2_author")
    )
    return expand_links_to_rows(scored_links, *cascade.sides).select(
        "l1_id", "l2_id", "author_sim"
    )


def sweep_thresholds(
    books: DataFrame,
    editions: DataFrame,
    percents: Sequence[int],
    spec: LinkSpec = BOOK_LINK_SPEC,
) -> DataFrame:
    """Count candidate pairs, matched rows per side and verified pairs above each title similarity threshold.

    The join runs once at the lowest threshold and is reused for the others.
    """
    left, right = prepare_link_sources(books, editions, spec)
    title_pairs = find_similar_titles(left, right, min(percents) / 100)
    links = link_by_author_rule(title_pairs, left, right, spec.verifies_author)
    partial_counts = union_all(
        title_pairs.selectExpr("sim", "n_left * n_right AS n_pairs"),
        title_pairs.groupBy("l1_key")
        .agg(F.max("sim").alias("sim"), F.max("n_left").alias("l1_rows"))
        .drop("l1_key"),
        title_pairs.groupBy("l2_key")
        .agg(F.max("sim").alias("sim"), F.max("n_right").alias("l2_rows"))
        .drop("l2_key"),
        links.selectExpr("sim", "n_left * n_right AS author_pairs"),
    )
    aggs_by_threshold = {
        percent: _conditional_sums(
            partial_counts.columns[1:], col("sim") > percent / 100
        )
        for percent in percents
    }
    return aggregate_by_label(partial_counts, "threshold_pct", aggs_by_threshold)


def evaluate_rules(
    labelled_df: DataFrame, label_col: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall in one pass. Null predictions count as negative."""
    predictions = {
        f"rule_{index}": coalesce(predicate, lit(False))
        for index, predicate in enumerate(rules.values())
    }

    def build_confusion_counts(prediction_col: str) -> dict[str, Column]:
        return {
            "true_pos": expr(f"count_if({prediction_col} AND {label_col})"),
            "false_pos": expr(f"count_if({prediction_col} AND NOT {label_col})"),
            "false_neg": expr(f"count_if(NOT {prediction_col} AND {label_col})"),
            "true_neg": expr(f"count_if(NOT {prediction_col} AND NOT {label_col})"),
        }

    aggs_by_rule = dict(
        zip(rules, map(build_confusion_counts, predictions), strict=True)
    )
    return aggregate_by_label(
        labelled_df.withColumns(predictions), "rule", aggs_by_rule
    ).selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_pos) AS precision",
        "try_divide(true_pos, true_pos + false_neg) AS recall",
    )


def _conditional_sums(columns: Sequence[str], condition: Column) -> dict[str, Column]:
    return {name: zeroifnull(F.sum(when(condition, col(name)))) for name in columns}
