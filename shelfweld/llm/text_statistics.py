"""Document-level text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

import string

import numpy as np

from shelfweld.llm.arrays import GOLDEN_GAMMA, merge_intervals, find_runs
from shelfweld.llm.texts import WHITE_SPACE, TextBatch, WordBatch

REPEAT_WINDOW = 8

# The UTF-8 byte values included in each count. Non-ASCII characters are counted by their leading byte.
_LEADING_BYTES = bytes(range(0xC0, 0x100))
_COUNTED_BYTES = {
    "word_chars": bytes(byte for byte in range(128) if byte not in WHITE_SPACE)
    + _LEADING_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_upper": string.ascii_uppercase.encode(),
    "n_lower": string.ascii_lowercase.encode(),
    "n_digits": string.digits.encode(),
    "n_non_ascii": _LEADING_BYTES,
    "n_stops": b".",
    "n_commas": b",;:",
    "n_exclamations": b"!?",
}
_LINE_COUNT_COLUMNS = ("n_lines", "n_dup_lines", "n_sentence_lines")
COUNT_COLUMNS = (
    "n_words",
    *_COUNTED_BYTES,
    *_LINE_COUNT_COLUMNS,
    "n_repeat_words",
    "n_distinct_words",
    "n_short_words",
)


def compute_text_statistics(texts: TextBatch) -> dict[str, np.ndarray]:
    """Compute all ``COUNT_COLUMNS`` for every text. Words are separated by ASCII whitespace.

    Blank lines are ignored. ``n_dup_lines`` counts duplicates of an earlier line, and ``n_sentence_lines`` counts
    lines ending in terminal punctuation. ``n_repeat_words`` counts words covered by an eight-word window that
    occurs at least twice in the text.
    """
    words = WordBatch(texts)
    histograms = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in texts.each
        ]
    )
    line_counts = np.array([_count_lines(text) for text in texts.each]).T
    return {
        "n_words": words.counts,
        **{
            name: histograms[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _COUNTED_BYTES.items()
        },
        **dict(zip(_LINE_COUNT_COLUMNS, line_counts, strict=True)),
        "n_repeat_words": _count_repeated_words(words),
        "n_distinct_words": words.shingle_sets(1)[1],
        "n_short_words": np.bincount(
            words.owners[words.lengths <= 3], minlength=len(words.counts)
        ),
    }


def _count_lines(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.rstrip()[-1] in b'.!?"' for line in lines),
    )


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    keys = (
        words.window_hashes(REPEAT_WINDOW)[starts]
        + words.owners[starts].astype(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(keys)
    _, frequencies = find_runs(keys[order])
    repeated_starts = np.sort(starts[order[np.repeat(frequencies > 1, frequencies)]])
    # Offset each text by its index to leave a gap, so that intervals do not merge across texts.
    shifted_starts = repeated_starts + words.owners[repeated_starts]
    span_starts, span_stops = merge_intervals(
        shifted_starts, shifted_starts + REPEAT_WINDOW
    )
    row_indices = words.owners[
        repeated_starts[np.searchsorted(shifted_starts, span_starts)]
    ]
    return np.bincount(row_indices, span_stops - span_starts, len(words.counts)).astype(
        np.int64
    )
