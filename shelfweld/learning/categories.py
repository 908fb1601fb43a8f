"""A naive Bayes text classifier that trains all its cross-validation models in a single counting pass.

A word's weight for a class is ``ln((observed + 1) / (expected + 1))``, where the expected count assumes
that word and class are independent. Unlike Laplace smoothing, this is not biased towards large classes,
which matters because class sizes in a catalog differ by two orders of magnitude.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    transform,
    when,
)

from shelfweld.functions.similarity import tokenize_words
from shelfweld.functions.text import Text
from shelfweld.operators.skew import lookup_join
from shelfweld.sources.scratch import materialize
from shelfweld.sources.warehouse import SNAPSHOT, Table

N_FOLDS = 3
# Models 0 to N_FOLDS - 1 each hold out their own fold. The full model trains on all labeled rows.
FULL_MODEL_ID = N_FOLDS
# Feature hashing caps each model at this many rows, regardless of vocabulary size.
N_FEATURES = 1 << 17
# Broadcast the models if their combined worst-case size fits this limit, which allows about fifty classes.
MAX_BROADCAST_BYTES = 128 << 20
# Bias feature added to every text; its weights are the class priors.
_PRIOR_FEATURE = -1


def hash_features(text: Text) -> Column:
    hashed = transform(
        tokenize_words(text), lambda word: pmod(F.hash(word), lit(N_FEATURES))
    )
    return array_append(array_distinct(hashed), _PRIOR_FEATURE)


@dataclass(frozen=True)
class TextClassifier:
    """A fitted classifier. ``weights`` holds an array of per-class weights for each ``model`` and ``feature``."""

    classes: Sequence[str]
    weights: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, classes: Sequence[str]) -> TextClassifier:
        """Train on rows with ``features``, a ``label`` from ``classes``, and a fold ID in the ``model`` column."""
        exploded_df = train_df.select(
            col("model").alias("fold"), "label", explode("features").alias("feature")
        )
        counts_df = exploded_df.groupBy("fold", "label", "feature").count()
        cv_df = counts_df.withColumn(
            "model", explode(expr(f"array_remove(sequence(0, {FULL_MODEL_ID}), fold)"))
        )
        class_counts = (
            F.sum(when(col("label") == name, col("count")).otherwise(0))
            for name in classes
        )
        observed_df = materialize(
            cv_df.groupBy("model", "feature").agg(
                array(*class_counts).cast("array<double>").alias("observed"),
                F.sum("count").alias("total"),
            )
        )
        shares_df = observed_df.groupBy("model").agg(
            _sum_arrays("observed", len(classes)).alias("sizes"),
            F.sum("total").alias("model_total"),
        )
        shares_df = shares_df.selectExpr(
            "model", "transform(sizes, size -> size / model_total) AS shares"
        )
        weights = _per_class_array(
            f"IF(feature = {_PRIOR_FEATURE}, ln(observed[#] + 0.01D), ln((observed[#] + 1) / (total * shares[#] + 1)))",
            len(classes),
        )
        weighted_df = observed_df.join(broadcast(shares_df), "model").withColumn(
            "weights", weights.cast("array<float>")
        )
        return cls(classes, weighted_df.select("model", "feature", "weights"))

    def predict(
        self, df: DataFrame, keys: Sequence[str], output_col: str = "predicted"
    ) -> DataFrame:
        """Predict the class of each row, identified by ``keys``, or null if its model had no training labels.

        ``df`` must have ``features`` and may specify a ``model`` per row. If the weights are small enough,
        they are broadcast so that each text is aggregated map-side and only the scores are shuffled.
        """
        model = "model" if "model" in df.columns else lit(FULL_MODEL_ID).alias("model")
        exploded_df = df.select(*keys, model, explode("features").alias("feature"))
        max_weight_bytes = (N_FOLDS + 1) * N_FEATURES * (48 + 4 * len(self.classes))
        if max_weight_bytes <= MAX_BROADCAST_BYTES:
            weighted_df = exploded_df.join(
                broadcast(self.weights), ["model", "feature"], "left"
            )
        else:
            weighted_df = lookup_join(
                exploded_df, self.weights, ["model", "feature"], "left"
            )
        scores_df = weighted_df.groupBy(*keys).agg(
            _sum_arrays("weights", len(self.classes)).alias("scores")
        )
        argmax = expr("int(array_position(scores, array_max(scores))) - 1")
        return scores_df.select(
            *keys,
            get(lit(list(self.classes)).cast("array<string>"), argmax).alias(
                output_col
            ),
        )

    def save(self, table: Table, **reports: DataFrame) -> None:
        """Save the full model and any accompanying reports as a table snapshot."""
        classes = table.spark.range(1).select(
            lit(list(self.classes)).cast("array<string>").alias("classes")
        )
        table.commit(
            SNAPSHOT,
            weights=self.weights.filter(col("model") == FULL_MODEL_ID),
            classes=classes,
            **reports,
        )

    @classmethod
    def load(cls, table: Table) -> TextClassifier:
        return cls(table.read("classes").first().classes, table.read("weights"))


def _sum_arrays(column: str, n_classes: int) -> Column:
    return _per_class_array(f"sum({column}[#])", n_classes)


def _per_class_array(template: str, n_classes: int) -> Column:
    """Build an array by substituting each class index for ``#`` in a SQL template. Unlike a lambda, it uses codegen."""
    elements = ", ".join(
        template.replace("#", str(index)) for index in range(n_classes)
    )
    return expr(f"CAST(array({elements}) AS array<double>)")
