"""Exact substring deduplication: remove long byte strings that repeat in a corpus, using sharded suffix arrays.

Identical *windows* of ``min_bytes`` are adjacent in a suffix array. A corpus-wide array would not fit in one task,
so the corpus is partitioned such that identical windows always land in the same shard:

1. Each window selects a content-defined *anchor*, a substring of half its length (its minimizer). Adjacent windows
   usually select the same one. A window whose anchor occurs once cannot repeat, which rules out most of the text.
2. All occurrences of an anchor go to one shard, keyed by the position of one of them. Consecutive anchors of a
   repeated passage thus stay together, and a document emits the passage as one *run* of bytes. Identical runs
   are deduplicated.
3. Each shard is suffix-sorted, and windows that match neither neighbour are reported as unique.
4. Windows that were sent to a shard and not reported as unique are removed from their document.

A frequent anchor gets a dedicated shard. If it occurs in so many distinct contexts that even this shard exceeds
``MAX_SHARD_BYTES``, its windows are shuffled individually and counted by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    sort_array,
    struct,
)

from shelfweld.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    merge_intervals,
    parent_indices,
    concat_ranges,
    find_runs,
    to_list_array,
)
from shelfweld.llm.steps import (
    select_id_and_text,
    filter_by_group,
    store,
    stored,
    to_utf8_bytes,
    text_version,
)
from shelfweld.llm.suffix_array import build_suffix_arrays
from shelfweld.llm.texts import (
    BATCH_BYTES,
    Columns,
    TextBatch,
    hash_slices,
    map_batches,
    map_texts,
    sliding_uint64_view,
    text_udf,
)

# A shard holds all copies of a region of this size, except for anchors that occur more than FREQUENCY_THRESHOLD times.
REGION_BYTES = 1024
FREQUENCY_THRESHOLD = 16
MAX_SHARD_BYTES = 128 << 10

_ROW_KEY = ["doc_id", "version"]
_WINDOW_RANGE_SCHEMA = "doc_id long, version int, first int, n_windows int"
_REMOVAL_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept_bytes binary, mended string"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every window of ``min_bytes`` UTF-8 bytes that also occurs elsewhere, including in the same text.

    Returns, per input row, ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (byte offsets,
    ``stop`` exclusive), the remaining ``kept_bytes``, the decoded ``kept_text`` with partial characters dropped,
    and the original row as ``document``.

    All occurrences are removed, including the first, and duplicates are detected on the original input. Null text is
    treated as empty. A duplicate row counts as a second occurrence of its text. Rows with a null id are excluded
    from matching and left unchanged.
    """
    if min_bytes < 1:
        raise ValueError("A repeat needs at least one byte")
    version = text_version(docs[text_col])
    texts = select_id_and_text(docs, id_col, text_col, version.alias("version")).filter(
        "doc_id IS NOT NULL"
    )
    ranges = _find_sharded_and_unique_windows(texts, min_bytes)
    removal = text_udf(
        partial(_remove_repeated_bytes, min_bytes),
        _REMOVAL_SCHEMA,
        text=to_utf8_bytes(docs[text_col]),
        sent=ranges["sent"],
        unique=ranges["unique"],
    )
    kept_text = coalesce("cut.mended", col("cut.kept_bytes").cast("string")).alias(
        "kept_text"
    )
    return (
        docs.join(
            ranges,
            (docs[id_col] == ranges["doc_id"]) & (version == ranges["version"]),
            "left",
        )
        .select(
            docs[id_col].cast("long").alias("doc_id"),
            removal.alias("cut"),
            struct(docs["*"]).alias("document"),
        )
        .select(
            "doc_id",
            "cut.n_bytes",
            "cut.n_removed",
            "cut.spans",
            "cut.kept_bytes",
            kept_text,
            "document",
        )
    )


@stored
def _find_sharded_and_unique_windows(texts: DataFrame, min_bytes: int) -> DataFrame:
    """For each text with a repeated anchor, return the window ranges ``sent`` to a shard and those found ``unique``."""
    assignments = _assign_shards(texts, min_bytes)
    shards = _build_shards(texts, assignments, min_bytes)
    within_limit = col("shard_bytes") <= MAX_SHARD_BYTES
    # Shards of similar size need a similar number of iterations, so they are suffix-sorted together.
    sorted_shards = (
        shards.filter(within_limit)
        .repartition("shard")
        .sortWithinPartitions("shard_bytes", "shard")
    )
    unique_ranges = map_batches(
        sorted_shards, partial(_search_shards, min_bytes), _WINDOW_RANGE_SCHEMA
    )
    if not shards.filter(~within_limit).isEmpty():
        unique_ranges = unique_ranges.unionByName(
            _find_unique_windows_by_hash(shards.filter(~within_limit), min_bytes)
        )
    unique_by_text = unique_ranges.groupBy(*_ROW_KEY).agg(
        collect_list(struct("first", "n_windows")).alias("unique")
    )
    return assignments.join(unique_by_text, _ROW_KEY, "left")


@stored
def _assign_shards(texts: DataFrame, min_bytes: int) -> DataFrame:
    anchor_ranges = store(
        map_texts(
            texts,
            partial(_select_anchors, min_bytes),
            f"{_WINDOW_RANGE_SCHEMA}, anchor long, n_places int",
        )
    )
    # Order by document first, so that all anchors of a passage resolve to the same copy of it.
    region = expr(
        f"min(shiftleft(xxhash64(doc_id), 24) + first DIV {REGION_BYTES}) AS region"
    )
    repeated = filter_by_group(
        anchor_ranges,
        ["anchor"],
        F.sum("n_places").alias("frequency"),
        region,
        having="frequency > 1",
    )
    shard = expr(f"IF(frequency > {FREQUENCY_THRESHOLD}, anchor, region) AS shard")
    return repeated.groupBy(*_ROW_KEY).agg(
        sort_array(collect_set(struct(shard, "first", "n_windows"))).alias("sent")
    )


@stored
def _build_shards(texts: DataFrame, sent: DataFrame, min_bytes: int) -> DataFrame:
    """Return the distinct runs of shards that may hold a unique window. A run's origin is valid only if ``sent_once``."""
    schema = "doc_id long, version int, first int, shard long, run binary"
    all_runs = map_texts(
        texts.join(sent, _ROW_KEY), partial(_extract_runs, min_bytes), schema
    )
    origin_aggs = [F.min(name).alias(name) for name in (*_ROW_KEY, "first")]
    distinct_runs = store(
        all_runs.groupBy("shard", "run").agg(
            expr("count(*) = 1 AS sent_once"), *origin_aggs
        )
    )
    shard_aggs = expr("sum(length(run)) AS shard_bytes"), expr(
        "bool_or(sent_once) AS is_open"
    )
    return filter_by_group(
        distinct_runs, ["shard"], *shard_aggs, having="is_open"
    ).drop("n_rows", "is_open")


def _find_unique_windows_by_hash(shards: DataFrame, min_bytes: int) -> DataFrame:
    windows = shards.selectExpr(
        "*", f"explode(sequence(0, length(run) - {min_bytes})) AS shift"
    )
    return (
        windows.groupBy(
            "shard", expr(f"xxhash64(substring(run, shift + 1, {min_bytes}))")
        )
        .agg(
            expr("count(*) = 1 AND bool_and(sent_once) AS is_unique"),
            expr("min(first + shift) AS first"),
            *(F.min(name).alias(name) for name in _ROW_KEY),
        )
        .filter("is_unique")
        .selectExpr(*_ROW_KEY, "first", "1 AS n_windows")
    )


def _select_anchors(min_bytes: int, rows: pa.RecordBatch, texts: TextBatch) -> Columns:
    """Return one row per range of windows sharing an anchor, which may occur at several positions in periodic text."""
    anchor_bytes = (min_bytes + 1) // 2
    n_candidates = min_bytes - anchor_bytes + 1
    position_mask = np.uint64(0xFFFFFFFF)
    # Pack each candidate's prefix hash into the high bits and its position into the low bits, so ties go to the leftmost.
    minimizers = (
        sliding_uint64_view(texts.data) << np.uint64(8 * max(8 - anchor_bytes, 0))
    ) * GOLDEN_GAMMA & ~position_mask
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    n_compared = 1
    while n_compared < n_candidates:
        step = min(n_compared, n_candidates - n_compared)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_compared += step

    window_starts = concat_ranges(
        texts.starts, np.maximum(texts.sizes - min_bytes + 1, 0)
    )
    change_points, _ = find_runs(minimizers[window_starts])
    positions = (minimizers[window_starts[change_points]] & position_mask).view(
        np.int64
    )
    row_indices = np.searchsorted(texts.starts, positions, "right") - 1
    anchors = hash_slices(texts.data, positions, positions + anchor_bytes)
    group_starts, n_positions = find_runs(anchors, row_indices)
    return {name: rows[name].take(row_indices[group_starts]) for name in _ROW_KEY} | {
        "first": window_starts[change_points[group_starts]]
        - texts.starts[row_indices[group_starts]],
        "n_windows": np.diff(change_points[group_starts], append=len(window_starts)),
        "anchor": anchors[group_starts].view(np.int64),
        "n_places": n_positions,
    }


def _extract_runs(min_bytes: int, rows: pa.RecordBatch, texts: TextBatch) -> Columns:
    """Extract the bytes of each maximal range of a text's windows assigned to the same shard."""
    row_indices, range_starts, n_windows = _flatten_window_ranges(rows["sent"])
    shards = rows["sent"].flatten().field("shard").to_numpy()
    offsets = sizes_to_offsets(n_windows)
    group_starts, n_ranges = find_runs(row_indices, shards, range_starts - offsets[:-1])
    starts = texts.starts[row_indices[group_starts]] + range_starts[group_starts]
    stops = (
        starts
        + offsets[group_starts + n_ranges]
        - offsets[group_starts]
        + min_bytes
        - 1
    )
    return {name: rows[name].take(row_indices[group_starts]) for name in _ROW_KEY} | {
        "first": range_starts[group_starts],
        "shard": shards[group_starts],
        "run": [
            texts.data[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
        ],
    }


def _search_shards(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Search complete shards, about a megabyte at a time. The last shard of a batch may continue in the next batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        shard_starts, _ = find_runs(rows["shard"].to_numpy())
        byte_offsets = sizes_to_offsets(rows["shard_bytes"].to_numpy()[shard_starts])[
            :-1
        ]
        chunk_starts = shard_starts[find_runs(byte_offsets // BATCH_BYTES)[0]]
        for start, size in zip(chunk_starts[:-1], np.diff(chunk_starts), strict=True):
            yield _find_unique_windows(min_bytes, rows.slice(start, size))
        pending = [rows.slice(chunk_starts[-1])]
    for rows in pending:
        yield _find_unique_windows(min_bytes, rows)


def _find_unique_windows(min_bytes: int, rows: pa.RecordBatch) -> Columns:
    """Find unique windows by suffix-sorting each shard's concatenated runs, skipping windows that cross a run's end."""
    data = np.frombuffer(b"".join(rows["run"].to_pylist()), np.uint8)
    sizes = pc.binary_length(rows["run"]).to_numpy().astype(np.int64)
    starts = sizes_to_offsets(sizes)[:-1]
    suffix_array = build_suffix_arrays(
        data, np.add.reduceat(sizes, find_runs(rows["shard"].to_numpy())[0])
    )

    is_unique = np.zeros(len(data), bool)
    is_unique[concat_ranges(starts, sizes - min_bytes + 1)] = True
    suffix_array = suffix_array[is_unique[suffix_array]]
    windows = sliding_window_view(data, min_bytes)
    chunk_size = BATCH_BYTES // (4 * min_bytes) + 1
    for start in range(0, len(suffix_array), chunk_size):
        suffixes = suffix_array[start : start + chunk_size + 1]
        prefixes = windows[suffixes]
        equals_next = (prefixes[:-1] == prefixes[1:]).all(axis=1)
        is_unique[suffixes[:-1][equals_next]] = is_unique[suffixes[1:][equals_next]] = (
            False
        )

    positions = np.flatnonzero(
        is_unique & np.repeat(rows["sent_once"].to_numpy(zero_copy_only=False), sizes)
    )
    row_indices = parent_indices(sizes)[positions]
    group_starts, n_windows = find_runs(
        positions - np.arange(len(positions)), row_indices
    )
    origins = rows.select([*_ROW_KEY, "first"]).take(row_indices[group_starts])
    range_starts = (
        origins["first"].to_numpy()
        + positions[group_starts]
        - starts[row_indices[group_starts]]
    )
    return {name: origins[name] for name in _ROW_KEY} | {
        "first": range_starts,
        "n_windows": n_windows,
    }


def _remove_repeated_bytes(
    min_bytes: int, rows: pa.RecordBatch, texts: TextBatch
) -> Columns:
    """Remove duplicate spans. ``mended`` holds the repaired text if a UTF-8 character was split, and null otherwise."""
    is_duplicate = np.zeros(len(texts.data), bool)
    for column, value in (("sent", True), ("unique", False)):
        row_indices, range_starts, n_windows = _flatten_window_ranges(rows[column])
        is_duplicate[
            concat_ranges(texts.starts[row_indices] + range_starts, n_windows)
        ] = value
    boundaries = np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1]) + 1
    starts, stops = merge_intervals(boundaries[::2], boundaries[1::2] + min_bytes - 1)
    row_indices = np.searchsorted(texts.starts, starts, "right") - 1
    n_spans = np.bincount(row_indices, minlength=len(rows))
    offsets = np.column_stack([starts, stops]) - texts.starts[row_indices, None]

    kept_bytes = list(texts.each)
    repaired_texts = [None] * len(rows)
    for first_span, count in zip(*find_runs(row_indices), strict=True):
        row_idx, split_points = (
            row_indices[first_span],
            offsets[first_span : first_span + count].ravel().tolist(),
        )
        text = texts.each[row_idx]
        parts = [
            text[start:stop]
            for start, stop in zip(
                [0, *split_points[1::2]], [*split_points[::2], len(text)], strict=True
            )
        ]
        kept_bytes[row_idx] = b"".join(parts)
        if any(
            offset < len(text) and 0x80 <= text[offset] < 0xC0
            for offset in split_points
        ):
            repaired_texts[row_idx] = "".join(
                part.decode(errors="ignore") for part in parts
            )
    return {
        "n_bytes": texts.sizes,
        "n_removed": texts.sizes - np.fromiter(map(len, kept_bytes), np.int64),
        "spans": to_list_array(
            pa.StructArray.from_arrays(list(offsets.T), ["start", "stop"]), n_spans
        ),
        "kept_bytes": kept_bytes,
        "mended": repaired_texts,
    }


def _flatten_window_ranges(
    ranges: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, ``first`` and ``n_windows`` of every range in a list column."""
    range_starts, n_windows = (
        ranges.flatten().field(name).to_numpy().astype(np.int64)
        for name in ("first", "n_windows")
    )
    return (
        parent_indices(ranges.value_lengths().fill_null(0).to_numpy()),
        range_starts,
        n_windows,
    )
