"""Benchmark decontamination using size-partitioned MinHash containment search.

MinHash only estimates Jaccard similarity, which is near zero for a short item inside a long document. So, as
in LSH Ensemble (Zhu et al., VLDB 2016), the items are partitioned by size, here by powers of two. For each
partition, documents are split into overlapping passages of twice its upper bound. With these set sizes known,
the containment threshold converts to a Jaccard threshold, which determines the partition's number of hash functions.
An item that shares a MinHash value with any passage is a candidate, and is verified against the whole document.
Items shorter than a shingle are partitioned by word count and matched exactly against all windows of that length.

The items are indexed in blocks of bounded size. Each block is broadcast for one scan; no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    sort_array,
    struct,
)

from shelfweld.llm.arrays import (
    sizes_to_offsets,
    lookup_sorted,
    from_list_array,
    parent_indices,
    concat_ranges,
    find_runs,
    mix64,
    to_list_array,
)
from shelfweld.llm.steps import (
    select_id_and_text,
    doc_version_condition,
    store,
    text_version,
)
from shelfweld.llm.texts import (
    ALPHANUMERIC_TABLE,
    Columns,
    TextBatch,
    WordBatch,
    map_texts,
)
from shelfweld.operators.ordering import with_running_total

# Maximum shingles per block, which one item may overrun. Each item adds SKETCH_WEIGHT to its shingle count.
BLOCK_WEIGHT = 3_000_000
SKETCH_WEIGHT = 100
# Upper size bound of the first partition.
MIN_SIZE_BOUND = 16

_MATCH_SCHEMA = (
    "doc_id long, version int, item_id long, n_shared long, n_item_shingles long"
)


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.5,
    shingle_words: int = 5,
    miss_rate: float = 1e-4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, item_id, containment`` where a document has at least ``threshold`` of an item's shingles.

    ``items`` must have ``item_id`` and ``text`` columns. Words are runs of letters and digits, with A-Z lower-cased.
    The reported containment is exact. The false negative rate is about ``miss_rate`` for a pair right at the
    threshold, and about ``miss_rate ** 2`` for a fully contained item.

    An item shorter than a shingle matches every document that contains its words consecutively, with no false
    negatives. Null texts and texts without words match nothing. Duplicate rows produce one match, and null ids are
    passed through. ``version``, a hash of the text, distinguishes documents that share an id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    texts = select_id_and_text(
        docs, id_col, text_col, text_version(docs[text_col]).alias("version")
    )
    block_matches = []
    for block in _iter_item_blocks(items, shingle_words):
        index = docs.sparkSession.sparkContext.broadcast(
            _build_index(block, shingle_words, threshold, miss_rate)
        )
        block_matches.append(
            store(
                map_texts(
                    texts,
                    partial(_search_index, index, shingle_words, threshold),
                    _MATCH_SCHEMA,
                )
            )
        )
        index.destroy()
    return (
        reduce(DataFrame.union, block_matches)
        .distinct()
        .withColumn("containment", expr("n_shared / n_item_shingles"))
    )


def drop_contaminated(
    docs: DataFrame, matches: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop the rows of ``docs`` matched by ``find_benchmark_items``, preserving all columns."""
    return docs.join(
        matches, doc_version_condition(docs[id_col], docs[text_col], matches), "anti"
    )


def flag_contaminated(
    docs: DataFrame, matches: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, sorted matching ``item_ids`` and maximum ``containment`` (0 if none) per row of ``docs``.

    Rows with a null id, and different texts that share an id, are each flagged based on their own text.
    """
    matches_by_doc = matches.groupBy("doc_id", "version").agg(
        sort_array(collect_set(struct("item_id")))["item_id"].alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    # Hash before the join to avoid shuffling the full texts.
    doc_keys = docs.select(
        docs[id_col].alias("row_id"), text_version(docs[text_col]).alias("row_version")
    )
    return doc_keys.join(
        matches_by_doc, expr("row_id <=> doc_id AND row_version = version"), "left"
    ).select(
        col("row_id").alias("doc_id"),
        coalesce(matches_by_doc["item_ids"], array()).alias("item_ids"),
        coalesce(matches_by_doc["containment"], lit(0.0)).alias("containment"),
    )


def _iter_item_blocks(items: DataFrame, width: int) -> Iterator[pa.Table]:
    def shingle_items(rows: pa.RecordBatch, texts: TextBatch) -> Columns:
        words = WordBatch(texts, ALPHANUMERIC_TABLE)
        shingles, sizes = words.shingle_sets(width)
        for length in range(1, width):
            short_items = np.flatnonzero(words.counts == length)
            shingles[sizes_to_offsets(sizes)[short_items]] = words.window_hashes(
                length
            )[words.firsts[short_items]]
        lists = to_list_array(shingles.view(np.int64), sizes)
        return {
            "item_id": rows["doc_id"],
            "shingles": lists,
            "n_words": words.counts,
            "weight": sizes + SKETCH_WEIGHT,
        }

    schema = "item_id long, shingles array<long>, n_words long, weight long"
    sets = store(
        map_texts(
            select_id_and_text(items, "item_id", "text"), shingle_items, schema
        ).filter("size(shingles) > 0")
    )
    total_weight = sets.agg(F.sum("weight")).first()[0] or 0
    if total_weight <= BLOCK_WEIGHT:
        yield sets.toArrow()
        return
    sets_with_totals = with_running_total(
        sets, ["item_id", "shingles"], "weight", "reached"
    )
    for block in range(total_weight // BLOCK_WEIGHT + 1):
        yield sets_with_totals.filter(f"reached DIV {BLOCK_WEIGHT} = {block}").toArrow()


def _minhash_permutations(n_hashes: int) -> np.ndarray:
    """Return coefficient pairs ``a, b`` for the 32-bit hash functions ``a * (x xor b)``."""
    return mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).view(np.uint32).reshape(
        -1, 2
    ) | np.uint32(1)


def _build_index(
    block: pa.Table, width: int, threshold: float, miss_rate: float
) -> dict:
    """Index a block of items: their shingles and, per size bound, the sorted MinHash keys and their item indices.

    For items shorter than a shingle, ``phrases`` maps each word count to the sorted hashes and their item indices.
    """
    shingles, sizes = from_list_array(block["shingles"])
    bounds = np.maximum(1 << np.ceil(np.log2(sizes)).astype(np.int64), MIN_SIZE_BOUND)
    n_words = block["n_words"].to_numpy()
    phrases = {}
    partitions = {}
    for length in np.unique(n_words[n_words < width]).tolist():
        members = np.flatnonzero(n_words == length)
        keys = shingles[sizes_to_offsets(sizes)[members]].view(np.uint64)
        phrases[length] = np.sort(keys), members[np.argsort(keys)]
        bounds[members] = 0
    for bound in np.unique(bounds[bounds > 0]).tolist():
        members = np.flatnonzero(bounds == bound)
        min_size = sizes[members].min()
        jaccard = threshold * min_size / (min_size + 2 * bound)
        n_hashes = math.ceil(math.log(miss_rate) / math.log1p(-jaccard))
        values, starts = (
            shingles[np.repeat(bounds == bound, sizes)].astype(np.uint32),
            sizes_to_offsets(sizes[members])[:-1],
        )
        minhashes = np.array(
            [
                np.minimum.reduceat((values ^ b) * a, starts)
                for a, b in _minhash_permutations(n_hashes)
            ]
        )
        keys = (np.arange(n_hashes)[:, None] << 32 | minhashes).ravel()
        order = np.argsort(keys)
        # A single-hash Bloom filter rejects nearly all passage MinHash values before the binary search.
        bloom_filter = np.zeros(1 << min((64 * len(keys)).bit_length(), 23), bool)
        bloom_filter[minhashes & np.uint32(len(bloom_filter) - 1)] = True
        partitions[bound] = (
            n_hashes,
            bloom_filter,
            keys[order],
            members[order % len(members)].astype(np.int32),
        )
    return {
        "item_ids": block["item_id"].combine_chunks(),
        "shingles": shingles.view(np.uint64),
        "starts": sizes_to_offsets(sizes),
        "sizes": sizes,
        "partitions": partitions,
        "phrases": phrases,
    }


def _search_index(
    shared_index: Broadcast,
    width: int,
    threshold: float,
    rows: pa.RecordBatch,
    texts: TextBatch,
) -> Columns:
    index = shared_index.value
    words = WordBatch(texts, ALPHANUMERIC_TABLE)
    shingles, counts = words.shingles(width)
    starts = sizes_to_offsets(counts)
    matches = [np.empty((3, 0), np.int64), *_phrase_matches(index["phrases"], words)]
    for doc, candidates in _candidates(
        index["partitions"], shingles.astype(np.uint32), counts
    ):
        sizes = index["sizes"][candidates]
        item_shingles = index["shingles"][
            concat_ranges(index["starts"][candidates], sizes)
        ]
        hits, _ = lookup_sorted(
            np.sort(shingles[starts[doc] : starts[doc + 1]]), item_shingles
        )
        n_shared = np.bincount(parent_indices(sizes)[hits], minlength=len(sizes))
        matches.append(
            np.stack([np.full(len(sizes), doc), candidates, n_shared])[
                :, n_shared / sizes >= threshold
            ]
        )
    doc_indices, item_indices, n_shared = np.concatenate(matches, axis=1)
    return {
        "doc_id": rows["doc_id"].take(doc_indices),
        "version": rows["version"].take(doc_indices),
        "item_id": index["item_ids"].take(item_indices),
        "n_shared": n_shared,
        "n_item_shingles": index["sizes"][item_indices],
    }


def _phrase_matches(phrases: dict, words: WordBatch) -> Iterator[np.ndarray]:
    """Yield short-item matches per phrase length: document indices, item indices and overlaps (always 1)."""
    for length, (keys, items) in phrases.items():
        starts = words.window_starts(length)
        hits, key_positions = lookup_sorted(keys, words.window_hashes(length)[starts])
        docs, key_starts = np.divmod(
            np.unique(words.owners[starts[hits]] * len(keys) + key_positions), len(keys)
        )
        n_items = np.searchsorted(keys, keys[key_starts], "right") - key_starts
        yield np.stack(
            [
                docs.repeat(n_items),
                items[concat_ranges(key_starts, n_items)],
                np.ones(n_items.sum(), np.int64),
            ]
        )


def _candidates(
    partitions: dict, shingles: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield, per partition and document, the items that share a MinHash value with any of the document's passages."""
    if not partitions:
        return
    max_hashes = max(n_hashes for n_hashes, *_ in partitions.values())
    for bound, docs, minhashes in _passage_minhashes(
        shingles, counts, max_hashes, max(partitions)
    ):
        if bound not in partitions:
            continue
        n_hashes, bloom_filter, keys, items = partitions[bound]
        bloom_hits = np.flatnonzero(
            bloom_filter.take(
                minhashes[:, :n_hashes] & np.uint32(len(bloom_filter) - 1)
            )
        )
        passages, hash_indices = np.divmod(bloom_hits, n_hashes)
        hits, key_positions = lookup_sorted(
            keys, hash_indices << 32 | minhashes[passages, hash_indices]
        )
        hit_docs = docs[passages[hits]]
        for run_start, n_hits in zip(*find_runs(hit_docs), strict=True):
            key_starts = np.unique(key_positions[run_start : run_start + n_hits])
            yield hit_docs[run_start], np.unique(
                items[
                    concat_ranges(
                        key_starts,
                        np.searchsorted(keys, keys[key_starts], "right") - key_starts,
                    )
                ]
            )


def _passage_minhashes(
    shingles: np.ndarray, counts: np.ndarray, n_hashes: int, max_bound: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size bound with the document index and MinHash signature of every passage.

    A passage is two adjacent chunks of ``bound`` shingles, and every second passage becomes a chunk for the next
    bound. Each shingle is therefore hashed only once for all partitions.
    """
    bound = MIN_SIZE_BOUND
    offsets = sizes_to_offsets(counts)
    n_chunks = -(-counts // bound)
    docs = parent_indices(n_chunks)
    positions = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    chunks = shingles[
        np.minimum(
            offsets[docs] + positions * bound + np.arange(bound)[:, None],
            offsets[docs + 1] - 1,
        )
    ]
    minhashes = np.stack(
        [((chunks ^ b) * a).min(axis=0) for a, b in _minhash_permutations(n_hashes)],
        axis=1,
    )
    while bound <= max_bound:
        has_next = np.diff(docs, append=-1) == 0
        minhashes = np.minimum(minhashes, minhashes[np.arange(len(docs)) + has_next])
        yield bound, docs, minhashes
        is_even = positions % 2 == 0
        bound = 2 * bound
        docs = docs[is_even]
        positions = positions[is_even] // 2
        minhashes = minhashes[is_even]
