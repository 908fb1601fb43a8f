"""Linear-time suffix array construction without recursion or renaming (GSACA; Baier, CPM 2016).

The *grouping* phase starts with one group of suffixes per first byte and processes the groups in descending order.
When a group is processed, its suffixes have the same longest Lyndon prefix. Each appends that prefix to its
*previous smaller* suffix, the nearest one to its left that is in a lower group, which then moves to a new group
directly above its old one.

The *sorting* phase processes the finished groups in ascending order. A suffix consists of its Lyndon prefix, possibly
repeated, followed by a suffix from a lower group, whose rank is already known. This gives the order within the group.

Groups are small, so NumPy vectorization would gain nothing on one string. Many strings are therefore sorted in
lockstep: each step processes the next group of every string that has one left.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfweld.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)

# Three positions are packed into one 63-bit sort key.
_POSITION_BITS = 21
MAX_BYTES = (1 << _POSITION_BITS) - 1


def build_suffix_arrays(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the byte strings concatenated in ``data``, as offsets into ``data``."""
    if len(data) > MAX_BYTES:
        raise ValueError(f"At most {MAX_BYTES} bytes can be sorted at a time")
    groups = _SuffixGroups(data, sizes)
    return _sort_grouped_suffixes(groups, _group(groups, sizes))


class _GroupingStep(NamedTuple):
    """The groups finished in one step, one per string. Members form chains of consecutive Lyndon prefix repeats."""

    groups: np.ndarray
    members: np.ndarray
    chain_lengths: np.ndarray
    after_chains: np.ndarray


class _SuffixGroups:
    """Groups of suffixes, each identified by the first of its consecutive slots in the suffix array.

    Members are listed in text order. Deletion is lazy: a suffix that moves out stays listed and is skipped on read.
    """

    def __init__(self, data: np.ndarray, sizes: np.ndarray):
        n_bytes = len(data)
        self.of, self.size, self.ending_at, self._list_start, self._list_size = (
            np.zeros((5, n_bytes + 1), np.int64)
        )
        self._lists = np.empty(2 * n_bytes, np.int64)
        self._n_listed = 0
        slots = np.arange(n_bytes)
        by_first_byte = np.sort(
            (parent_indices(sizes) << 8 | data) << _POSITION_BITS | slots
        )
        self._found(by_first_byte & MAX_BYTES, by_first_byte >> _POSITION_BITS, slots)

    def members(self, groups: np.ndarray) -> np.ndarray:
        sizes = self._list_size[groups]
        candidates = self._lists[concat_ranges(self._list_start[groups], sizes)]
        return candidates[self.of[candidates] == groups.repeat(sizes)]

    def lift(self, suffixes: np.ndarray, chain_lengths: np.ndarray) -> None:
        """Move suffixes to the highest slots of their groups, creating one new group per chain length."""
        keys = self.of[suffixes] << _POSITION_BITS | chain_lengths
        order = keys.argsort(kind="stable")
        keys = keys[order]
        run_starts, n_moved = find_runs(keys >> _POSITION_BITS)
        old_groups = keys[run_starts] >> _POSITION_BITS
        self.size[old_groups] = n_remaining = self.size[old_groups] - n_moved
        ends = old_groups + n_remaining
        is_nonempty = n_remaining > 0
        self.ending_at[ends[is_nonempty]] = old_groups[is_nonempty]
        self._found(suffixes[order], keys, concat_ranges(ends, n_moved))

    def _found(self, suffixes: np.ndarray, keys: np.ndarray, slots: np.ndarray) -> None:
        """Create one group for each run of equal keys."""
        run_starts, sizes = find_runs(keys)
        groups = slots[run_starts]
        self.of[suffixes] = groups.repeat(sizes)
        self.size[groups] = self._list_size[groups] = sizes
        self.ending_at[groups + sizes] = groups
        self._list_start[groups] = self._n_listed + run_starts
        self._lists[self._n_listed : self._n_listed + len(suffixes)] = suffixes
        self._n_listed += len(suffixes)


def _group(groups: _SuffixGroups, sizes: np.ndarray) -> list[_GroupingStep]:
    """Run the grouping phase.

    Unfinished suffixes form a linked list in text order, so the left link points to the previous smaller suffix.
    """
    offsets = sizes_to_offsets(sizes[sizes > 0])
    starts = offsets[:-1]
    ends = offsets[1:]
    sentinel = offsets[-1]
    left = np.arange(-1, sentinel)
    right = np.arange(1, sentinel + 2)
    left[starts] = right[ends - 1] = sentinel
    steps = []
    while len(ends):
        finished = groups.ending_at[ends]
        members = groups.members(finished)
        neighbours = left[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = neighbours[1:] != members[:-1]
        boundaries = is_boundary.nonzero()[0]
        chain_lengths = boundaries[1:] - boundaries[:-1]
        previous_smaller = neighbours[boundaries[:-1]]
        next_smaller = right[members[boundaries[1:] - 1]]
        right[previous_smaller], left[next_smaller] = next_smaller, previous_smaller
        has_previous = previous_smaller != sentinel
        groups.lift(previous_smaller[has_previous], chain_lengths[has_previous])
        steps.append(_GroupingStep(finished, members, chain_lengths, next_smaller))
        has_more = finished > starts
        ends = finished[has_more]
        starts = starts[has_more]
    return steps


def _sort_grouped_suffixes(
    groups: _SuffixGroups, steps: list[_GroupingStep]
) -> np.ndarray:
    """Sort each group by the number of prefix repeats, then by the rank of the suffix that follows them."""
    order = np.empty(len(groups.of) - 1, np.int64)
    rank = np.zeros(len(groups.of), np.int64)
    for finished, members, chain_lengths, next_smaller in reversed(steps):
        n_repeats = -concat_ranges(-chain_lengths, chain_lengths)
        keys = (
            groups.of[members] << _POSITION_BITS | n_repeats
        ) << _POSITION_BITS | rank[next_smaller].repeat(chain_lengths)
        slots = concat_ranges(finished, groups.size[finished])
        order[slots] = sorted_members = members[keys.argsort(kind="stable")]
        rank[sorted_members] = slots + 1
    return order
