"""PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006): similar sets are guaranteed to share a signature.

Sets that meet the similarity threshold have similar sizes, so they share a *size band*, within which their Hamming
distance is bounded. Each band partitions the element domain into groups, and each group into three parts. A
signature hashes a set's elements in two of a group's three parts. One differing element leaves one of the group's
three signatures intact, so it takes two to change them all, and there are too many groups for that to happen in each.

The spare groups allow prefix filtering: a set keeps only its rarest signatures, just enough that the allowed
differences cannot change them all. All sets order signatures the same way, so two similar sets both keep their
rarest shared one. This prunes empty and boilerplate signatures, which unrelated sets have in common.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

import numpy as np

from shelfweld.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges, mix64

N_PARTS = 3
SUBSETS = np.array(list(combinations(range(N_PARTS), N_PARTS - 1)))
# Correctness needs only half a group per allowed difference. The extra groups allow prefix filtering.
GROUPS_PER_DIFFERENCE = Fraction(3, 4)


class PartEnum:
    """Signature scheme for one Jaccard threshold: the size bands and the number of groups in each."""

    def __init__(self, threshold: Fraction):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        self.threshold = threshold
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(
                math.floor((upper_bounds[-1] + 1) * max(1 / threshold, Fraction(5, 4)))
            )
        self.band_tops = np.array(upper_bounds)
        self.n_groups = np.array(
            [
                math.ceil(GROUPS_PER_DIFFERENCE * bound * (1 / threshold - 1)) + 2
                for bound in upper_bounds
            ]
        )

    def sign(
        self,
        sizes: np.ndarray,
        n_shared: np.ndarray,
        elements: np.ndarray,
        frequencies: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index and hash of each selected signature.

        Sets are described by their full ``sizes`` and the ``n_shared`` ``elements`` that also occur in another set;
        ``frequencies`` counts the sets containing each. Omitted elements count as differences from any other set.
        A pair is found in the band of its smaller set, so each set also gets signatures in the band below its own.
        """
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        own_band = np.searchsorted(self.band_tops, sizes)
        max_match_size = n_shared * (numerator + denominator) // numerator - sizes
        lower_band_max = np.where(own_band > 0, self.band_tops[own_band - 1], 0)
        signatures = []
        for bands, match_size in (
            (own_band, max_match_size),
            (own_band - 1, np.minimum(max_match_size, lower_band_max)),
        ):
            max_differences = (sizes + match_size) * (denominator - numerator) // (
                denominator + numerator
            ) - (sizes - n_shared)
            is_eligible = (max_differences >= 0) & (
                match_size * denominator >= sizes * numerator
            )
            element_mask = np.repeat(is_eligible, n_shared)
            set_indices, hashes, min_frequencies = self._enumerate(
                bands[is_eligible],
                n_shared[is_eligible],
                elements[element_mask],
                frequencies[element_mask],
            )
            selected = _select_rarest_signatures(
                set_indices, hashes, min_frequencies, max_differences[is_eligible]
            )
            signatures.append(
                (np.flatnonzero(is_eligible)[set_indices[selected]], hashes[selected])
            )
        set_indices, hashes = map(np.concatenate, zip(*signatures, strict=True))
        return set_indices, hashes

    def _enumerate(
        self,
        bands: np.ndarray,
        counts: np.ndarray,
        elements: np.ndarray,
        frequencies: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, hash and minimum element frequency of every signature, in group order."""
        n_parts = N_PARTS * self.n_groups[bands]
        set_indices = parent_indices(counts)
        parts = sizes_to_offsets(n_parts)[set_indices] + (
            elements % n_parts[set_indices].astype(np.uint64)
        ).view(np.int64)
        part_sums = np.zeros(n_parts.sum(), np.uint64)
        min_frequencies = np.full(n_parts.sum(), np.iinfo(np.int64).max)
        np.add.at(part_sums, parts, elements)
        np.minimum.at(min_frequencies, parts, frequencies)
        n_signatures = len(SUBSETS) * self.n_groups[bands]
        seeds = mix64(concat_ranges(bands << 40, n_signatures).view(np.uint64))
        hashes = mix64(
            seeds + part_sums.reshape(-1, N_PARTS)[:, SUBSETS].sum(axis=2).ravel()
        )
        return (
            parent_indices(n_signatures),
            hashes,
            min_frequencies.reshape(-1, N_PARTS)[:, SUBSETS].min(axis=2).ravel(),
        )


def _select_rarest_signatures(
    set_indices: np.ndarray,
    hashes: np.ndarray,
    min_frequencies: np.ndarray,
    max_differences: np.ndarray,
) -> np.ndarray:
    """Select each set's signatures, rarest first, until changing them all would take more than ``max_differences``.

    The first signature selected from a group costs one difference, and only the group's last one costs another.
    """
    order = np.lexsort((hashes, min_frequencies, set_indices))
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    ranks_by_group = ranks.reshape(-1, len(SUBSETS))
    costs = np.zeros(len(order), np.int64)
    costs[ranks_by_group.min(axis=1)] = costs[ranks_by_group.max(axis=1)] = 1
    prefix_costs = sizes_to_offsets(costs)[:-1]
    return order[
        prefix_costs - prefix_costs[np.searchsorted(set_indices, set_indices)]
        <= max_differences[set_indices]
    ]
