"""Logistic regression, trained on labeled pairs, that predicts whether a book and an edition are the same work."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    isnotnull,
    lit,
    nullif,
    pmod,
    regexp_replace,
    xxhash64,
)

from shelfweld.functions.similarity import (
    jaccard,
    overlap_coefficient,
    trigram_similarity,
    trigrams,
)
from shelfweld.functions.text import alnum_key
from shelfweld.operators.updates import union_all
from shelfweld.session import run_concurrently

N_FOLDS = 3

# All features are in [0, 1]. The similarity features are evidence of a match; the rest provide context for them.
SIMILARITY_FEATURES = (
    "title_sim",
    "title_key_sim",
    "title_overlap",
    "author_overlap",
    "author_contained",
    "both_overlap",
)
FEATURES = (
    *SIMILARITY_FEATURES,
    "numbers_differ",
    "title_unknown",
    "author_unknown",
    "title_if_author_unknown",
)


def with_features(pairs_df: DataFrame) -> DataFrame:
    """Add the non-null ``FEATURES`` columns to pairs with ``title, authors, book_title, book_author``."""
    text_cols = ("title", "book_title", "authors", "book_author")
    trigram_cols = {f"_{column}": trigrams(column) for column in text_cols}

    def extract_digits(title: str) -> Column:
        return regexp_replace(title, "[^0-9]+", "")

    def is_either_missing(left: str, right: str) -> Column:
        return F.expr(
            f"coalesce(array_size({left}) = 0, true) OR coalesce(array_size({right}) = 0, true)"
        )

    raw_features = {
        "title_sim": jaccard("_title", "_book_title"),
        "title_key_sim": trigram_similarity(
            alnum_key("title"), alnum_key("book_title")
        ),
        "title_overlap": overlap_coefficient("_title", "_book_title"),
        "author_overlap": overlap_coefficient("_authors", "_book_author"),
        "author_contained": contains(
            alnum_key("authors"), nullif(alnum_key("book_author"), lit(""))
        ),
        # Titles in a multi-volume set differ only by their numbers.
        "numbers_differ": (extract_digits("title") != "")
        & (extract_digits("title") != extract_digits("book_title")),
        "title_unknown": is_either_missing("_title", "_book_title"),
        "author_unknown": is_either_missing("_authors", "_book_author"),
    }
    interactions = {
        "both_overlap": F.expr("title_overlap * author_overlap"),
        "title_if_author_unknown": F.expr("title_overlap * author_unknown"),
    }
    numeric_cols = {
        name: coalesce(expr.cast("double"), lit(0.0))
        for name, expr in raw_features.items()
    }
    return (
        pairs_df.withColumns(trigram_cols)
        .withColumns(numeric_cols)
        .withColumns(interactions)
        .drop(*trigram_cols)
    )


def fit(featured: DataFrame, verdict: str = "same_book") -> PipelineModel:
    """Train on the pairs that have a label in the ``verdict`` column.

    Two synthetic pairs act as a prior: a match with all similarities at 1 and a non-match with all at 0.
    This gives a reasonable model even when there are no labels or only one class.
    """
    labeled_df = featured.filter(isnotnull(verdict)).select(
        *FEATURES, col(verdict).cast("double").alias("label")
    )
    prior_df = featured.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        *(
            f"double({'id' if name in SIMILARITY_FEATURES else 0}) AS {name}"
            for name in FEATURES
        ),
        "double(id) AS label",
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(
            regParam=0.001, maxIter=25, tol=1e-4, probabilityCol="probabilities"
        ),
    ]
    return Pipeline(stages=stages).fit(labeled_df.union(prior_df))


def score(model: PipelineModel, featured: DataFrame) -> DataFrame:
    """Add the match ``probability`` and a ``predicted`` flag that is true at 0.5 or above."""
    probability = vector_to_array(col("probabilities"))[1]
    scored_df = model.transform(featured).select(
        *featured.columns, probability.alias("probability")
    )
    return scored_df.withColumn("predicted", col("probability") >= 0.5)


def cross_fit(
    featured: DataFrame, verdict: str = "same_book"
) -> tuple[PipelineModel, DataFrame]:
    """Return the model trained on all labels, and out-of-fold predictions for every pair.

    Folds are assigned by hashing the two IDs, so repeated labels for a pair are held out together.
    """
    fold = pmod(xxhash64("l1_id", "l2_id"), lit(N_FOLDS))
    train_dfs = [
        featured,
        *(featured.filter(fold != held_out) for held_out in range(N_FOLDS)),
    ]
    full_model, *models = run_concurrently(
        featured.sparkSession, *(partial(fit, df, verdict) for df in train_dfs)
    )
    return full_model, union_all(
        *(
            score(model, featured.filter(fold == held_out))
            for held_out, model in enumerate(models)
        )
    )
