"""NumPy helpers for ragged arrays: variable-length lists stored in one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The odd integer nearest to 2**64 divided by the golden ratio, and a SplitMix64 multiplier.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash in which every output bit depends on every input bit."""
    values = values * GOLDEN_GAMMA
    values ^= values >> np.uint64(32)
    values *= _MIX_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1``."""
    shifts = (starts - sizes.cumsum() + sizes).repeat(sizes)
    return shifts + np.arange(len(shifts))


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive elements that are equal in all keys."""
    size = len(keys[0])
    is_boundary = np.ones(size + 1, bool)
    is_boundary[1:size] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_boundary[1:size] |= key[1:] != key[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals. The input must be sorted by start."""
    if not len(starts):
        return starts, stops
    max_stops = np.maximum.accumulate(stops)
    has_gap = starts[1:] > max_stops[:-1]
    return starts[np.append(True, has_gap)], max_stops[np.append(has_gap, True)]


def lookup_sorted(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the query keys that are found, and their positions in ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys, query_keys)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    matched = in_bounds[sorted_keys[positions[in_bounds]] == query_keys[in_bounds]]
    return matched, positions[matched]


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list sizes of an Arrow list column. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Pack numeric lists into binary values, which Spark transfers without per-element processing."""
    offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())],
    )


def from_binary_array(
    binary_array: pa.Array, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``to_binary_array`` into flattened values and list sizes."""
    binary_array = binary_array.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data[bounds[0] : bounds[-1]], dtype),
        np.diff(bounds) // np.dtype(dtype).itemsize,
    )
