"""Executor-side text processing: size-bounded document batches in one byte buffer, tokenization and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfweld.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    mix64,
)

# A task processes about this much text at a time, or a single document if that is larger.
BATCH_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"
_PUNCTUATION = bytes(byte for byte in range(128) if not bytes([byte]).isalnum())

# Byte translation tables for tokenization. After translation, space is the only word delimiter.
CASE_SENSITIVE_TABLE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION)).lower()

_PADDING = b" " * 16
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]


class TextBatch:
    """UTF-8 texts concatenated into one buffer, each surrounded by spaces. Nulls are treated as empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        self.each: list[bytes] = [
            text or b"" for text in column.cast(pa.large_binary()).to_pylist()
        ]
        self.data = b" ".join([b"", *self.each, _PADDING])
        self.sizes = np.fromiter(map(len, self.each), np.int64, len(self.each))
        self.starts = sizes_to_offsets(self.sizes + 1)[:-1] + 1


class WordBatch:
    """The words of a ``TextBatch``, indexed across the batch, with their positions, row indices and 64-bit hashes."""

    def __init__(
        self, texts: TextBatch, translation_table: bytes = CASE_SENSITIVE_TABLE
    ):
        data = texts.data.translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.firsts = np.searchsorted(self.starts, texts.starts)
        self.counts = np.diff(self.firsts, append=len(self.starts))
        self.owners = parent_indices(self.counts)
        self.hashes = _hash_words(data, self.starts, self.lengths)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within a single text."""
        return concat_ranges(self.firsts, np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash every window of ``width`` words, indexed by first word. Only entries at ``window_starts`` are valid."""
        hashes, current_width = self.hashes, 1
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes = mix64(mix64(hashes[:-step]) + hashes[step:])
            current_width += step
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes in order and their count per text. A non-empty text under ``width`` words has one."""
        sizes = np.maximum(self.counts - width + 1, self.counts > 0)
        hashes = np.zeros(len(self.hashes), np.uint64)
        window_hashes = self.window_hashes(width)
        hashes[: len(window_hashes)] = window_hashes
        is_short = (self.counts > 0) & (self.counts < width)
        for start, count in zip(
            self.firsts[is_short], self.counts[is_short], strict=True
        ):
            hashes[start] = xxhash.xxh3_64_intdigest(
                self.hashes[start : start + count].tobytes()
            )
        return hashes[concat_ranges(self.firsts, sizes)], sizes

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and their count per text."""
        shingles, sizes = self.shingles(width)
        for start, stop in pairwise(sizes_to_offsets(sizes).tolist()):
            shingles[start:stop].sort()
        row_indices = parent_indices(sizes)
        distinct_indices, _ = find_runs(shingles, row_indices)
        return shingles[distinct_indices], np.bincount(
            row_indices[distinct_indices], minlength=len(sizes)
        )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view that reads the eight bytes at each offset as a uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    slices = (
        data[start:stop]
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, slices), np.uint64, len(starts))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns by name, casting them to the schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, TextBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a function to each size-bounded batch of rows and the ``TextBatch`` built from its ``text`` column."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows in split_by_weight(
                batch, pc.binary_length(batch["text"]), batch_bytes
            ):
                yield func(rows, TextBatch(rows["text"]))

    return map_batches(df, process_partition, schema)


def text_udf(
    func: Callable[[pa.RecordBatch, TextBatch], Columns], schema: str, **inputs: Column
) -> Column:
    """Like ``map_texts``, but as a scalar UDF returning one struct per input row. Only ``inputs`` leave the JVM."""
    return_type = StructType.fromDDL(schema)
    names = list(inputs)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), names)
        slices = split_by_weight(batch, pc.binary_length(batch["text"]), BATCH_BYTES)
        results = [
            pa.RecordBatch.from_pydict(
                func(rows, TextBatch(rows["text"])), arrow_schema
            )
            for rows in slices
        ]
        return pa.concat_batches(results).to_struct_array()

    return arrow_udf(process_batch, return_type)(*inputs.values())


def split_by_weight(
    batch: pa.RecordBatch, weights: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices whose total weight, excluding the last row, is below ``limit``."""
    offsets = sizes_to_offsets(weights.fill_null(0).to_numpy())[:-1]
    for start, size in zip(*find_runs(offsets // limit), strict=True):
        yield batch.slice(start, size)


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each word. Nearly all are at most 16 bytes and take a vectorized path that reads them as two uint64s."""
    blocks = sliding_uint64_view(data)
    hashes = mix64(
        blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    over_8_bytes = np.flatnonzero(lengths > 8)
    second_blocks = (
        blocks[starts[over_8_bytes] + 8]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[over_8_bytes] - 8, 8)]
    )
    hashes[over_8_bytes] = mix64(hashes[over_8_bytes]) + second_blocks
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    hashes[over_16_bytes] = hash_slices(
        data, starts[over_16_bytes], starts[over_16_bytes] + lengths[over_16_bytes]
    )
    return mix64(hashes)
