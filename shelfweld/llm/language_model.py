"""Stupid Backoff scoring (Brants et al., EMNLP 2007) with distributed n-gram count tables.

1. Encode the documents once, in blocks of a few megabytes.
2. Explode their n-grams and aggregate them into a count table partitioned by the n-gram's 64-bit hash.
3. Join the exploded n-grams to that table, one partition at a time.
4. Regroup the counts by block, back off to the longest known n-gram for each word, and sum the
   log scores per document.

A corpus has several n-grams per word, so shuffle size is reduced in two ways. N-grams are pre-aggregated within
each block, which also reduces skew from hot keys, and are packed into one row per block and partition.
No table is broadcast, and a task holds only one partition of the counts in memory at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from shelfweld.llm.arrays import (
    lookup_sorted,
    from_binary_array,
    parent_indices,
    concat_ranges,
    find_runs,
    mix64,
    to_binary_array,
    to_list_array,
)
from shelfweld.llm.steps import select_id_and_text, store
from shelfweld.llm.texts import (
    LOWERCASE_TABLE,
    Columns,
    TextBatch,
    WordBatch,
    map_batches,
    map_texts,
)
from shelfweld.operators.sizing import get_shuffle_partitions

BLOCK_BYTES = 3 << 20
GRAMS_PER_PARTITION = 1_000_000
# Partitions are assigned to tasks by hash, so several per task are needed to balance the load.
PARTITIONS_PER_TASK = 4
# Number of passes used to shuffle the partitions. Each pass frees its disk space before the next starts.
N_PASSES = 3

_UINT8_MAX = 255


@dataclass(frozen=True)
class NgramModel:
    """Counts of n-grams of all lengths up to ``order``. ``counts`` has the columns ``partition, gram, n``."""

    counts: DataFrame
    order: int
    n_partitions: int
    n_words: int


def count_ngrams(
    docs: DataFrame, order: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> NgramModel:
    """Count all n-grams in ``docs`` to build a model for scoring other documents with ``score_documents``."""
    return _build_ngram_model(
        _encode_blocks(docs, id_col, text_col), order, min_count=1
    )


def score_documents(
    docs: DataFrame,
    model: NgramModel | None = None,
    order: int = 3,
    backoff: float = 0.4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score``, ``perplexity``, ``n_backoffs`` and ``n_unknown`` per input row.

    A word's score is ``count(context word) / count(context)`` for the longest known n-gram, using up to
    ``order - 1`` preceding words from the same text, multiplied by ``backoff`` for each context word dropped.
    The unigram score is ``max(count(word), 1) / (number of words + 1)``. Words are split on ASCII whitespace,
    with A-Z lowercased.

    Without a ``model``, scoring is leave-one-out: each document uses the counts from all *other* rows, since
    all its n-grams would otherwise be known. Duplicate rows count as other rows. IDs are passed through and may
    be null. Null text is treated as empty; a text without words has a score of 0 and null perplexity.
    """
    blocks = _encode_blocks(docs, id_col, text_col)
    leave_own_out = model is None
    # An n-gram that occurs once appears in no other document, so pruning it does not affect leave-one-out scores.
    model = model or _build_ngram_model(blocks, order, min_count=2)
    matched = _union_all(
        [
            _join_counts(blocks, model, partition_range)
            for partition_range in _partition_ranges(model.n_partitions)
        ]
    )
    score_block = partial(
        _score_block, model.order, model.n_words, backoff, leave_own_out
    )
    schema = (
        "doc_id long, n_words long, log10_score double, n_backoffs long, n_unknown long"
    )
    cogrouped = blocks.groupBy("block").cogroup(matched.groupBy("block"))
    scores = cogrouped.applyInArrow(
        lambda block, counts: score_block(block, counts), schema
    )
    return scores.withColumn(
        "perplexity", expr("pow(10, -try_divide(log10_score, n_words))")
    )


def _encode_blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return one row per block with its document IDs and lengths, vocabulary, and dictionary-encoded texts."""

    def encode_block(batch: pa.RecordBatch, texts: TextBatch) -> Columns:
        words = WordBatch(texts, LOWERCASE_TABLE)
        n_texts = np.array([len(batch)])
        vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        byte_planes = codes.astype("<u4").view(np.uint8).reshape(-1, 4).T
        return {
            "doc_ids": to_list_array(batch["doc_id"], n_texts),
            "lengths": to_list_array(words.counts, n_texts),
            "n_words": [len(codes)],
            "vocabulary": [vocabulary.tobytes()],
            "codes": [zstandard.compress(byte_planes.tobytes(), 1)],
        }

    schema = "doc_ids array<long>, lengths array<long>, n_words long, vocabulary binary, codes binary"
    blocks = map_texts(
        select_id_and_text(docs, id_col, text_col), encode_block, schema, BLOCK_BYTES
    )
    return store(blocks.withColumn("block", monotonically_increasing_id()))


def _iter_ngrams(block: dict, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the last-word indices and hashes of a block's n-grams, for each length from 1 to ``order``."""
    byte_planes = np.frombuffer(zstandard.decompress(block["codes"]), np.uint8).reshape(
        4, -1
    )
    word_hashes = np.frombuffer(block["vocabulary"], np.uint64)[
        np.frombuffer(byte_planes.T.tobytes(), "<u4")
    ]
    lengths = np.array(block["lengths"])
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    grams = word_hashes
    for context_size in range(order):
        if context_size:
            grams = mix64(np.roll(grams, 1)) + word_hashes
        end_indices = np.flatnonzero(positions >= context_size)
        yield end_indices, grams[end_indices]


def _assign_partitions(grams: np.ndarray, n_partitions: int) -> np.ndarray:
    """Partition n-grams into equal hash ranges, so sorting by hash also sorts by partition."""
    return ((grams >> np.uint64(32)) * np.uint64(n_partitions) >> np.uint64(32)).view(
        np.int64
    )


def _partition_ranges(n_partitions: int) -> list[range]:
    step = math.ceil(n_partitions / N_PASSES)
    return [range(start, start + step) for start in range(0, n_partitions, step)]


def _explode_ngrams(
    blocks: DataFrame, order: int, n_partitions: int, partition_range: range
) -> DataFrame:
    """Return sorted distinct ``grams`` and their ``occurrences`` per block and partition in ``partition_range``."""

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            grams = np.concatenate([hashes for _, hashes in _iter_ngrams(block, order)])
            partitions = _assign_partitions(grams, n_partitions)
            grams = np.sort(
                grams[
                    (partitions >= partition_range.start)
                    & (partitions < partition_range.stop)
                ]
            )
            distinct_indices, occurrences = find_runs(grams)
            partitions = _assign_partitions(grams[distinct_indices], n_partitions)
            run_starts, sizes = find_runs(partitions)
            yield {
                "partition": partitions[run_starts],
                "block": np.full(len(run_starts), block["block"]),
                "grams": to_binary_array(grams[distinct_indices], sizes),
                "occurrences": to_binary_array(occurrences.astype(np.uint32), sizes),
            }

    return map_batches(
        blocks.drop("doc_ids"),
        explode_blocks,
        "partition int, block long, grams binary, occurrences binary",
    )


def _group_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Split batches that are already sorted by ``partition`` into one iterator per partition."""
    slices = (
        (batch["partition"][start].as_py(), batch.slice(start, size))
        for batch in batches
        for start, size in zip(*find_runs(batch["partition"].to_numpy()), strict=True)
    )
    for partition, group in groupby(slices, itemgetter(0)):
        yield partition, map(itemgetter(1), group)


def _build_ngram_model(blocks: DataFrame, order: int, min_count: int) -> NgramModel:
    if order < 1:
        raise ValueError("The order must be at least 1")
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    min_partitions = N_PASSES * PARTITIONS_PER_TASK * get_shuffle_partitions(blocks)
    n_partitions = max(math.ceil(n_words * order / GRAMS_PER_PARTITION), min_partitions)

    def aggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for partition, slices in _group_by_partition(batches):
            partial_counts = []
            for batch in slices:
                partial_counts.append(
                    (
                        from_binary_array(batch["grams"], np.uint64)[0],
                        from_binary_array(batch["occurrences"], np.uint32)[0],
                    )
                )
                if (
                    sum(len(grams) for grams, _ in partial_counts[1:])
                    > GRAMS_PER_PARTITION
                ):
                    partial_counts = [_merge_ngram_counts(partial_counts)]
            grams, counts = _merge_ngram_counts(partial_counts)
            keep_mask = counts >= min_count
            yield {
                "partition": np.full(keep_mask.sum(), partition),
                "gram": grams[keep_mask].view(np.int64),
                "n": counts[keep_mask],
            }

    def count_ngrams_in_range(partition_range: range) -> DataFrame:
        exploded = _explode_ngrams(blocks, order, n_partitions, partition_range).drop(
            "block"
        )
        repartitioned = exploded.repartition("partition").sortWithinPartitions(
            "partition"
        )
        return store(
            map_batches(
                repartitioned, aggregate_counts, "partition int, gram long, n long"
            )
        )

    return NgramModel(
        _union_all(
            [
                count_ngrams_in_range(partition_range)
                for partition_range in _partition_ranges(n_partitions)
            ]
        ),
        order,
        n_partitions,
        n_words,
    )


def _merge_ngram_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``(grams, counts)`` pairs, summing the counts for each distinct n-gram."""
    grams, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    sort_indices = np.argsort(grams)
    run_starts, _ = find_runs(grams[sort_indices])
    return grams[sort_indices[run_starts]], np.add.reduceat(
        counts[sort_indices], run_starts, dtype=np.int64
    )


def _join_counts(
    blocks: DataFrame, model: NgramModel, partition_range: range
) -> DataFrame:
    """Left-join exploded n-grams to the count table, buffering each partition's counts and streaming its n-grams.

    Nearly all counts fit in one byte of ``small``. A value of 255 means the count is the next entry in ``large``.
    """

    def join_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, slices in _group_by_partition(batches):
            count_batches, known_grams = [], None
            for batch in slices:
                n_count_rows = batch["block"].null_count
                if known_grams is None:
                    count_batches.append(
                        batch.select(["gram", "n"]).slice(0, n_count_rows)
                    )
                if n_count_rows == len(batch):
                    continue
                if known_grams is None:
                    known_grams, known_counts = _sorted_counts(
                        pa.Table.from_batches(count_batches)
                    )
                probe_rows = batch.slice(n_count_rows)
                grams, sizes = from_binary_array(probe_rows["grams"], np.uint64)
                found, match_indices = lookup_sorted(known_grams, grams)
                counts = np.zeros(len(grams), np.int64)
                counts[found] = known_counts[match_indices]
                is_large = counts >= _UINT8_MAX
                yield {
                    "block": probe_rows["block"],
                    "partition": probe_rows["partition"],
                    "small": to_binary_array(
                        np.minimum(counts, _UINT8_MAX).astype(np.uint8), sizes
                    ),
                    "large": to_binary_array(
                        counts[is_large],
                        np.bincount(
                            parent_indices(sizes)[is_large], minlength=len(sizes)
                        ),
                    ),
                }

    exploded = _explode_ngrams(
        blocks, model.order, model.n_partitions, partition_range
    ).drop("occurrences")
    model_counts = model.counts.filter(
        col("partition").between(partition_range.start, partition_range.stop - 1)
    )
    combined = model_counts.unionByName(exploded, allowMissingColumns=True)
    repartitioned = combined.repartition("partition").sortWithinPartitions(
        expr("2L * partition + int(block IS NOT NULL)")
    )
    return store(
        map_batches(
            repartitioned,
            join_partitions,
            "block long, partition int, small binary, large binary",
        )
    )


def _sorted_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    grams = table["gram"].to_numpy().view(np.uint64)
    sort_indices = np.argsort(grams, kind="stable")
    return grams[sort_indices], table["n"].to_numpy()[sort_indices]


def _score_block(
    order: int,
    corpus_words: int,
    backoff: float,
    leave_own_out: bool,
    blocks: pa.Table,
    matched: pa.Table,
) -> pa.Table:
    (block,) = blocks.to_pylist()
    lengths = np.array(block["lengths"])
    doc_indices = parent_indices(lengths)
    end_indices, grams = zip(*_iter_ngrams(block, order), strict=True)
    sorted_matches = matched.sort_by("partition")
    totals = np.frombuffer(
        b"".join(sorted_matches["small"].to_pylist()), np.uint8
    ).astype(np.int64)
    totals[totals == _UINT8_MAX] = np.frombuffer(
        b"".join(sorted_matches["large"].to_pylist()), np.int64
    )
    gram_doc_indices = np.concatenate(
        [doc_indices[indices].astype(np.int32) for indices in end_indices]
    )
    all_counts = _lookup_ngram_counts(
        np.concatenate(grams), gram_doc_indices, totals, leave_own_out
    )
    counts = np.split(
        all_counts, np.cumsum([len(indices) for indices in end_indices])[:-1]
    )

    scores = np.maximum(counts[0], 1) / (
        corpus_words - leave_own_out * lengths[doc_indices] + 1
    )
    backoffs = np.zeros(len(doc_indices), np.int64)
    context_counts = counts[0]
    for word_indices, gram_counts in zip(end_indices[1:], counts[1:], strict=True):
        is_known = gram_counts > 0
        scores[word_indices[is_known]] = (
            gram_counts[is_known] / context_counts[word_indices[is_known] - 1]
        )
        backoffs[word_indices[~is_known]] += 1
        context_counts = np.zeros(len(doc_indices))
        context_counts[word_indices] = gram_counts

    def sum_per_document(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.bincount(doc_indices, values, len(lengths)).astype(dtype)

    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "n_words": lengths,
            "log10_score": sum_per_document(
                np.log10(scores) + backoffs * math.log10(backoff), np.float64
            ),
            "n_backoffs": sum_per_document(backoffs, np.int64),
            "n_unknown": sum_per_document(counts[0] == 0, np.int64),
        }
    )


def _lookup_ngram_counts(
    grams: np.ndarray, doc_indices: np.ndarray, totals: np.ndarray, leave_own_out: bool
) -> np.ndarray:
    """Return the count of each n-gram in a block, given the ``totals`` for its sorted distinct n-grams."""
    sort_indices = np.argsort(grams, kind="stable")
    grams = grams[sort_indices]
    sorted_counts = np.repeat(totals, find_runs(grams)[1])
    if leave_own_out:
        _, in_doc_counts = find_runs(grams, doc_indices[sort_indices])
        sorted_counts -= np.repeat(in_doc_counts, in_doc_counts)
    counts = np.empty_like(sorted_counts)
    counts[sort_indices] = sorted_counts
    return counts


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
