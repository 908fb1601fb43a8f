"""Deduplicate passages across documents using difference-cover anchors.

A difference cover modulo ``v`` is a set of residues whose differences give every residue. Wherever two copies of
a passage start, there is an offset below ``v`` words at which both are on a cover position. It is therefore
enough to hash *anchors*, the n-grams of ``window - v + 1`` words at those positions: about one word in five.

1. Count the anchors across the corpus, and keep those that occur in at least two documents.
2. Extend each shared anchor, to the left and right, to every full window that contains it.
3. Assign each such window to the smallest id that contains it, and remove its words from all other documents.

Duplicates are aggregated rather than compared pairwise, so a passage in a third of all documents costs no more
than the same number of distinct passages. Windows are compared by two 64-bit hashes, one for each half.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, expr, sort_array, struct

from shelfweld.llm.arrays import (
    from_list_array,
    merge_intervals,
    parent_indices,
    concat_ranges,
    find_runs,
    mix64,
    to_list_array,
)
from shelfweld.llm.steps import (
    select_id_and_text,
    filter_by_group,
    store,
    stored,
    to_utf8_bytes,
)
from shelfweld.llm.texts import Columns, TextBatch, WordBatch, map_texts, text_udf

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

_REMOVAL_SCHEMA = "n_words long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"


def remove_seen_passages(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns, per input row, ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (0-based word indices,
    ``stop`` exclusive), ``kept_text`` (the remaining words, space-joined) and the original row as ``document``.

    Words are split on ASCII whitespace, and windows are matched on the original text. Null text is treated as empty.
    Rows that share an id, including duplicate rows, are not deduplicated against each other. Rows with a null id
    are excluded from matching and keep all their words.
    """
    cover = DifferenceCover.for_window(window)
    texts = select_id_and_text(docs, id_col, text_col).filter("doc_id IS NOT NULL")
    ownership = _find_owned_windows(texts, cover)
    removal = text_udf(
        cover.cut,
        _REMOVAL_SCHEMA,
        text=to_utf8_bytes(docs[text_col]),
        anchors=ownership["anchors"],
        owned=ownership["owned"],
    )
    return (
        docs.join(ownership, docs[id_col] == ownership["doc_id"], "left")
        .select(
            docs[id_col].cast("long").alias("doc_id"),
            removal.alias("cut"),
            struct(docs["*"]).alias("document"),
        )
        .selectExpr(
            "doc_id",
            "cut.n_words",
            "cut.n_removed",
            "cut.spans",
            "string(cut.kept) AS kept_text",
            "document",
        )
    )


@dataclass(frozen=True)
class DifferenceCover:
    """Defines the anchor positions in a text and the windows that each anchor represents."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> DifferenceCover:
        """Choose the longest period whose anchors span at least a third of the window, to limit false positives."""
        if window < 1:
            raise ValueError("A window needs at least one word")
        return cls(
            window,
            max(
                period
                for period in DIFFERENCE_COVERS
                if 3 * (period - 1) <= 2 * (window - 1)
            ),
        )

    def anchors(self, rows: pa.RecordBatch, texts: TextBatch) -> Columns:
        words = WordBatch(texts)
        width = self.window - self.period + 1
        starts = words.window_starts(width)
        text_indices = words.owners[starts]
        positions = starts - words.firsts[text_indices]
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        is_anchor = in_cover[positions % self.period] & (
            words.counts[text_indices] >= self.window
        )
        return {
            "doc_id": rows["doc_id"].take(text_indices[is_anchor]),
            "position": positions[is_anchor],
            "anchor": words.window_hashes(width)[starts[is_anchor]].view(np.int64),
        }

    def extend(
        self, words: WordBatch, anchors: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and both hashes of each window containing an anchor, given anchor positions per text."""
        positions, sizes = from_list_array(anchors)
        text_indices = parent_indices(sizes)
        min_starts = words.firsts[text_indices] + np.maximum(
            positions - self.period + 1, 0
        )
        max_starts = words.firsts[text_indices] + np.minimum(
            positions, words.counts[text_indices] - self.window
        )
        is_valid = min_starts <= max_starts
        range_starts, range_stops = merge_intervals(
            min_starts[is_valid], max_starts[is_valid] + 1
        )
        starts = concat_ranges(range_starts, range_stops - range_starts)
        half_hashes = words.window_hashes((self.window + 1) // 2)
        head_hashes = half_hashes[starts]
        return (
            starts,
            head_hashes,
            mix64(head_hashes) + half_hashes[starts + self.window // 2],
        )

    def windows(self, rows: pa.RecordBatch, texts: TextBatch) -> Columns:
        words = WordBatch(texts)
        starts, head_hashes, window_hashes = self.extend(words, rows["anchors"])
        doc_ids = rows["doc_id"].take(words.owners[starts])
        return {
            "doc_id": doc_ids,
            "head": head_hashes.view(np.int64),
            "whole": window_hashes.view(np.int64),
        }

    def cut(self, rows: pa.RecordBatch, texts: TextBatch) -> Columns:
        """Remove the words of each window that contains a shared anchor, unless the text owns that window."""
        words = WordBatch(texts)
        starts, _, window_hashes = self.extend(words, rows["anchors"])
        owned_hashes, n_owned = from_list_array(rows["owned"])
        duplicate_starts = starts[
            ~np.isin(
                window_hashes.view(np.int64) + words.owners[starts],
                owned_hashes + parent_indices(n_owned),
            )
        ]
        span_starts, span_stops = merge_intervals(
            duplicate_starts, duplicate_starts + self.window
        )
        return _remove_words(
            texts, words, concat_ranges(span_starts, span_stops - span_starts)
        )


@stored
def _find_shared_anchors(texts: DataFrame, cover: DifferenceCover) -> DataFrame:
    """Return each ``doc_id`` with the sorted positions of its ``anchors`` that also occur in another document."""
    anchors = store(
        map_texts(texts, cover.anchors, "doc_id long, position int, anchor long")
    )
    shared_anchors = filter_by_group(
        anchors,
        ["anchor"],
        expr("min(doc_id) < max(doc_id) AS is_shared"),
        having="is_shared",
    )
    return shared_anchors.groupBy("doc_id").agg(
        sort_array(collect_set("position")).alias("anchors")
    )


@stored
def _find_owned_windows(texts: DataFrame, cover: DifferenceCover) -> DataFrame:
    """Return ``_find_shared_anchors`` plus ``owned``: the hashes of enclosing windows that no smaller id contains."""
    shared_anchors = _find_shared_anchors(texts, cover)
    windows = map_texts(
        texts.join(shared_anchors, "doc_id"),
        cover.windows,
        "doc_id long, head long, whole long",
    )
    window_owners = windows.groupBy("head", "whole").agg(
        F.min("doc_id").alias("doc_id")
    )
    owned_windows = window_owners.groupBy("doc_id").agg(
        collect_list("whole").alias("owned")
    )
    return shared_anchors.join(owned_windows, "doc_id", "left")


def _remove_words(
    texts: TextBatch, words: WordBatch, removed_indices: np.ndarray
) -> Columns:
    n_texts = len(texts.each)
    text_indices = words.owners[removed_indices]
    run_starts, run_lengths = find_runs(
        removed_indices - np.arange(len(removed_indices)), text_indices
    )
    span_starts = removed_indices[run_starts] - words.firsts[text_indices[run_starts]]
    spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + run_lengths], ["start", "stop"]
    )
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[removed_indices] = False
    text_masks = np.split(keep_mask, words.firsts[1:])
    kept_texts = [
        b" ".join(compress(text.split(), mask.tobytes()))
        for text, mask in zip(texts.each, text_masks, strict=True)
    ]
    return {
        "n_words": words.counts,
        "n_removed": np.bincount(text_indices, minlength=n_texts),
        "spans": to_list_array(
            spans, np.bincount(text_indices[run_starts], minlength=n_texts)
        ),
        "kept": kept_texts,
    }
