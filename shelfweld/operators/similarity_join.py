"""An exact trigram similarity join whose cost scales with input and output size rather than the Cartesian product.

For thresholds too low for this approach, ``find_similar_texts_tiled`` is also exact and splits the product into tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfweld.functions.signatures import (
    fingerprint,
    may_exceed_threshold,
    prefix_tokens,
    iter_similar_pairs,
)
from shelfweld.functions.similarity import pad_words, trigram_similarity
from shelfweld.operators.sizing import is_broadcast
from shelfweld.operators.skew import SkewedKeys, expand_pairs, pair_join
from shelfweld.operators.updates import union_with_label
from shelfweld.session import run_concurrently, register_pickle_by_value
from shelfweld.sources.scratch import (
    checkpoint_partitions,
    materialize,
    materialize_all,
)

register_pickle_by_value(__name__)

# A signature takes 8 bytes in storage and 40 bytes once exploded into a join row.
_ENTRY_GROWTH_FACTOR = 5
# Approximate slice size when subdividing a skewed bucket, and sample size for estimating its trigram frequencies.
_TEXTS_PER_SLICE = 10_000
_TYPICAL_TEXT_COUNT = 200
# Approximate number of texts from each side in a tile.
TEXTS_PER_TILE = 50_000
# Tiles contain fewer texts when the average row count per text exceeds this value.
_ROWS_PER_TEXT = 8

# Batches of similar pairs, each as three arrays: left text indices, right text indices and scores.
PairBatches = Iterator[tuple[np.ndarray, ...]]


@dataclass(frozen=True)
class TrigramJoin:
    """Finds the pairs of texts whose trigram similarity is strictly above ``threshold``.

    1. Deduplicate the texts on each side, so repeated titles are compared once.
    2. Generate candidates with an equi-join on partition signatures. Similar texts always share at least one.
    3. Prune nearly all false positives using sketches, then score the remaining candidates on the full texts.

    ``block`` lists blocking columns, which must exist and be equal on both sides. An ``approximate`` join
    uses four MinHash signatures per text instead, regardless of length. It still finds all exact matches, and
    misses at most 5% of pairs even at the threshold.
    """

    threshold: float = 0.9
    block: Sequence[str] = ()
    approximate: bool = False

    def rows(
        self, left: DataFrame, right: DataFrame, left_on: str, right_on: str
    ) -> DataFrame:
        """Return all similar row pairs, with ``sim`` and the columns of both inputs.

        Column names must not collide. Both inputs are read twice.
        """
        text_pairs = self.texts(left, right, left_on, right_on)
        return expand_pairs(
            text_pairs, left, [*self.block, left_on], right, [*self.block, right_on]
        )

    def texts(
        self, left: DataFrame, right: DataFrame, left_on: str, right_on: str
    ) -> DataFrame:
        """Return similar pairs of distinct texts, with ``sim`` and the row counts ``n_left`` and ``n_right``."""
        signed = materialize_all(
            self.sign(left, left_on, "left"), self.sign(right, right_on, "right")
        )
        return self.match(*signed, left_on, right_on)

    def sign(self, df: DataFrame, text: str, side: str) -> DataFrame:
        """Deduplicate and fingerprint the ``left`` or ``right`` side. A static side can be materialized and reused.

        If the input is already grouped, row counts are taken from the ``n_<side>`` column.
        """
        count_col = f"n_{side}"
        return (
            df.groupBy(*self.block, col(text).alias("text"))
            .agg(
                (F.sum(count_col) if count_col in df.columns else count("*")).alias(
                    "n_rows"
                )
            )
            .withColumn("hash", xxhash64(*self.block, "text"))
            .withColumn(
                "fingerprint",
                fingerprint("text", side, self.threshold, sampled=self.approximate),
            )
        )

    def match(
        self,
        signed_left: DataFrame,
        signed_right: DataFrame,
        left_on: str,
        right_on: str,
    ) -> DataFrame:
        """Return the same pairs as ``texts``, given the materialized output of ``sign`` for both sides."""
        columns = ("hash", "text", "n_rows", *self.block)
        left = signed_left.select(*columns).toDF(
            "left_hash", left_on, "n_left", *self.block
        )
        right = signed_right.select(*columns).toDF(
            "right_hash", right_on, "n_right", *self.block
        )
        score = trigram_similarity(left_on, right_on)
        candidates = self._candidates(signed_left, signed_right)
        if not is_broadcast(left):
            # Materialize so Spark knows the size and can broadcast a small candidate set instead of shuffling all texts.
            candidates = materialize(candidates)
        # Hash collisions do not affect the result: all texts with the same hash are joined and scored here.
        scored = (
            candidates.join(left, "left_hash")
            .join(right, ["right_hash", *self.block])
            .select(
                *self.block, left_on, right_on, score.alias("sim"), "n_left", "n_right"
            )
        )
        # Filtering before materializing would make Spark compute every score twice.
        return materialize(scored).filter(col("sim") > self.threshold)

    def _candidates(self, signed_left: DataFrame, signed_right: DataFrame) -> DataFrame:
        """Return the hash pairs of texts that share a bucket and pass the sketch filter.

        A small right side, such as a single batch, is broadcast to avoid shuffling the left side, provided
        it has no skewed buckets. Its materialized size includes its signatures.
        """
        left, right = (
            _assign_buckets(df, xxhash64(lit(0), *self.block))
            for df in (signed_left, signed_right)
        )
        if is_broadcast(signed_right, _ENTRY_GROWTH_FACTOR) and not SkewedKeys.between(
            right, right, ["bucket"]
        ):
            joined = _select_join_entries(left, "left").join(
                broadcast(_select_join_entries(right, "right")), "bucket"
            )
        else:
            joined = self._meet_in_shuffle(left, right)
        fingerprints = (
            expr(f"struct({side}_size AS size, {side}_sketch AS sketch)")
            for side in ("left", "right")
        )
        return (
            joined.filter(may_exceed_threshold(self.threshold, *fingerprints))
            .select("left_hash", "right_hash")
            .distinct()
        )

    def _meet_in_shuffle(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Shuffle join two large inputs on their buckets.

        Many texts with a common stem, such as numbered volumes, can skew a bucket without exceeding the
        similarity threshold. Such buckets are subdivided by each text's rarest trigrams, unless the texts are
        so similar that this would not at least halve the number of pairs.
        """
        skewed_keys = SkewedKeys.between(left, right, ["bucket"])
        hot_buckets = skewed_keys.on_both_sides()
        if not hot_buckets:
            return _meet(left, right, skewed_keys)
        refined = materialize(self._subdivide(left, right, hot_buckets))
        pair_counts = refined.groupBy("parent", "bucket").agg(
            expr("count_if(is_left) * count_if(NOT is_left) AS n_pairs")
        )
        split_buckets = hot_buckets.halved_to(
            pair_counts.groupBy("parent").sum("n_pairs").toDF("bucket", "n_pairs")
        )
        if not split_buckets:
            return _meet(left, right, skewed_keys)
        refined = replace(split_buckets, on=["parent"]).heavy_rows(refined)
        sides = refined.filter("is_left"), refined.filter("NOT is_left")
        refined_pairs = _meet(*sides, SkewedKeys.between(*sides, ["bucket"]))
        return _meet(
            split_buckets.light_rows(left), split_buckets.light_rows(right), skewed_keys
        ).union(refined_pairs)

    def _subdivide(
        self, left: DataFrame, right: DataFrame, hot_buckets: SkewedKeys
    ) -> DataFrame:
        """Assign entries from both sides to sub-buckets of each skewed ``parent`` bucket.

        The same sample of texts is replicated to every slice of a bucket. The choice of sample only affects
        how effectively the bucket is split.
        """
        entries = hot_buckets.with_sizes(
            union_with_label("role", {"left": left, "right": right})
        ).dropna(subset="_n_left")
        n_slices = f"ceil((_n_left + _n_right) / {_TEXTS_PER_SLICE})"
        members = entries.withColumn("slice", expr(f"pmod(hash, {n_slices})"))
        sample = entries.filter(
            f"pmod(xxhash64(hash), _n_left + _n_right) < {_TYPICAL_TEXT_COUNT}"
        ).withColumns(
            {
                "role": lit("typical"),
                "slice": expr(f"explode(sequence(0L, {n_slices} - 1))"),
            }
        )
        slices = (
            members.union(sample)
            .withColumn("text", pad_words("text"))
            .groupBy("bucket", "slice")
        )
        refine_entries = partial(_refine_bucket_entries, self.threshold)
        schema = "hash bigint, size int, sketch bigint, parent bigint, bucket bigint, is_left boolean"
        return slices.applyInArrow(lambda rows: refine_entries(rows), schema)


class TileAggregator(NamedTuple):
    """A function that aggregates a tile's pairs into record batches, together with its output schema.

    The function receives the tile's left side, right side and ``PairBatches``. Each side maps column names to
    arrays: ``text`` holds the distinct texts, while ``text_no`` (an index into ``text``) and the other input
    columns have one value per row.
    """

    summarize: Callable[
        [dict[str, pa.Array], dict[str, pa.Array], PairBatches],
        Iterator[pa.RecordBatch],
    ]
    schema: str


def find_similar_texts_tiled(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    threshold: float,
    aggregator: TileAggregator | None = None,
) -> DataFrame:
    """Find pairs of distinct texts whose similarity ``sim`` is strictly above a low ``threshold``.

    At low thresholds each text would need thousands of signatures, and unrelated texts would share them, so this
    counts shared trigrams for all pairs instead. The cost is quadratic in the number of distinct texts, but memory
    per task is bounded.

    The number of matching pairs is also quadratic. If ``aggregator`` is given, pairs are aggregated within the task
    that finds them and the per-tile results are returned instead. Each row pair belongs to exactly one tile, and
    the inputs are read multiple times.
    """
    if aggregator is None:
        left, right = materialize_all(
            left.select(left_on).distinct(), right.select(right_on).distinct()
        )
        pair_aggregator = TileAggregator(
            _build_pair_batches, "left string, right string, sim double"
        )
        pairs = find_similar_texts_tiled(
            left, right, left_on, right_on, threshold, pair_aggregator
        )
        return materialize(pairs.toDF(left_on, right_on, "sim"))
    summarize, schema = aggregator

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in zip(*batch.columns, strict=True):
                left_slice, right_slice = (
                    {name: column.values for name, column in side.items()}
                    for side in tile
                )
                yield from summarize(
                    left_slice,
                    right_slice,
                    iter_similar_pairs(
                        left_slice["spaced"], right_slice["spaced"], threshold
                    ),
                )

    left_slices, right_slices = run_concurrently(
        left.sparkSession,
        lambda: _build_tile_slices(left, left_on),
        lambda: _build_tile_slices(right, right_on),
    )
    # Each task reads its two checkpointed slices directly. A shuffle would write a copy of both for every tile.
    tiles = left_slices.toDF("left").crossJoin(
        right_slices.toDF("right").hint("shuffle_replicate_nl")
    )
    return tiles.mapInArrow(score_tiles, schema)


def _build_tile_slices(df: DataFrame, on: str) -> DataFrame:
    """Split one input into slices, each checkpointed as a single-row partition. Skewed texts span multiple slices."""
    rows = df.withColumnRenamed(on, "text").dropna(subset="text")
    passthrough_cols = {
        name: data_type for name, data_type in rows.dtypes if name != "text"
    }
    n_texts, n_rows = rows.agg(approx_count_distinct("text"), count("*")).first()
    n_slices = max(n_texts, n_rows // _ROWS_PER_TEXT) // TEXTS_PER_TILE + 1
    partition_hash = xxhash64("text")
    if skewed_keys := SkewedKeys.within(rows, ["text"]):
        partition_hash = when(isnull("_n_left"), partition_hash).otherwise(
            xxhash64(*rows.columns, spark_partition_id())
        )
        rows = skewed_keys.with_sizes(rows)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            records = pa.concat_batches(batches)
            text_indices = records["text"].dictionary_encode().indices
            distinct_texts = records.take(
                np.unique(text_indices.to_numpy(), return_index=True)[1]
            )
            columns = [
                distinct_texts["text"],
                distinct_texts["spaced"],
                text_indices,
                *(records[name] for name in passthrough_cols),
            ]
            yield pa.record_batch(
                [
                    pa.ListArray.from_arrays([0, len(column)], column)
                    for column in columns
                ],
                list(column_types),
            )

    column_types = {
        "text": "string",
        "spaced": "string",
        "text_no": "int",
        **passthrough_cols,
    }
    with_slice_id = rows.select(
        "text",
        *passthrough_cols,
        pmod(partition_hash, lit(n_slices)).cast("int").alias("_slice"),
    )
    partitioned = with_slice_id.repartitionById(n_slices, "_slice").withColumn(
        "spaced", pad_words("text")
    )
    packed = partitioned.mapInArrow(
        pack_partition,
        ", ".join(
            f"`{name}` array<{data_type}>" for name, data_type in column_types.items()
        ),
    )
    return checkpoint_partitions(packed.select(struct("*")))


def _build_pair_batches(
    left: dict[str, pa.Array], right: dict[str, pa.Array], pairs: PairBatches
) -> Iterator[pa.RecordBatch]:
    for left_indices, right_indices, scores in pairs:
        yield pa.record_batch(
            [
                left["text"].take(left_indices),
                right["text"].take(right_indices),
                scores,
            ],
            ["left", "right", "sim"],
        )


def _refine_bucket_entries(threshold: float, rows: pa.Table) -> pa.Table:
    sample_texts = rows.filter(pc.field("role") == "typical")["text"]
    tables = []
    for side in ("left", "right"):
        side_rows = rows.filter(pc.field("role") == side)
        row_indices, tokens = prefix_tokens(
            side_rows["text"], side, sample_texts, threshold
        )
        entries = (
            side_rows.select(["hash", "size", "sketch", "bucket"])
            .take(row_indices)
            .rename_columns({"bucket": "parent"})
        )
        refined = entries.append_column(
            "bucket", [tokens ^ entries["parent"].to_numpy()]
        )
        tables.append(
            refined.append_column(
                "is_left", [np.full(len(row_indices), side == "left")]
            )
        )
    return pa.concat_tables(tables)


def _meet(left: DataFrame, right: DataFrame, heavy: SkewedKeys) -> DataFrame:
    left = _select_join_entries(left, "left")
    right = _select_join_entries(right, "right")
    # Prevent an automatic broadcast: Spark's size estimate ignores that each text has many signatures.
    return pair_join(left, right if heavy else right.hint("merge"), ["bucket"], heavy)


def _select_join_entries(buckets: DataFrame, side: str) -> DataFrame:
    """Select the four numeric columns needed for the join, excluding the text."""
    return buckets.selectExpr(
        "bucket", *(f"{name} AS {side}_{name}" for name in ("hash", "size", "sketch"))
    )


def _assign_buckets(signed: DataFrame, parent: Column) -> DataFrame:
    """Explode to one row per signature and assign each row to a sub-bucket of ``parent``."""
    entries = signed.select(parent.alias("parent"), "hash", "text", "fingerprint.*")
    exploded = entries.withColumn("signature", explode("signatures"))
    return exploded.select(
        xxhash64("parent", "signature").alias("bucket"),
        "hash",
        "text",
        "size",
        "sketch",
    )
