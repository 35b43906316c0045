"""PartEnum signatures for Jaccard similarity, following Arasu, Ganti and Kaushik (VLDB 2006).

Similar sets have similar sizes, so each pair is matched in the size band of its smaller set, where
their Hamming distance is at most k. Each band hashes the feature domain into more than k / 2
partitions, so some partition contains at most one difference. Each partition is split into three
parts, and every subset of two parts produces a signature: the hash of the set's elements in those
parts. The subset that excludes the difference produces the same signature for both sets.

This implementation uses more partitions per band than required. Similar sets then share several
non-empty signatures, so each set can prune its most frequent ones, such as those from boilerplate.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np

from forumlake.llm.hashing import STRIDE, mix64

_NUM_PARTS = 3
_MAX_DIFFERENCES = 1
_SUBSETS = np.array(
    list(combinations(range(_NUM_PARTS), _NUM_PARTS - _MAX_DIFFERENCES))
)
_SURPLUS_FACTOR = 1.2
_SURPLUS_PARTITIONS = 8


class BandSignatures(NamedTuple):
    """A set's signatures in one band. A similar set in that band shares more than `spare`."""

    band: int
    signatures: np.ndarray
    spare: int


class PartEnum:
    """Signature generator for sets of 64-bit hashes.

    Two sets whose Jaccard similarity is at least `threshold` share a signature.
    """

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        self._shared, self._of = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self._band_tops = [1]
        while (max_size := self._band_tops[-1]) < 1 << 32:
            self._band_tops.append(
                max(max_size * 3 // 2, self._largest_partner(max_size), max_size + 1)
            )

    def similar(self, n_common: np.ndarray, n_total: np.ndarray) -> np.ndarray:
        """Test the Jaccard threshold in integer arithmetic. `n_total` is the sum of set sizes."""
        return n_common * self._of >= (n_total - n_common) * self._shared

    def sign(self, elements: np.ndarray) -> Iterator[BandSignatures]:
        """Yield signatures for a set's own band, and the band below if a match could fall in it."""
        size = len(elements)
        own_band = bisect_left(self._band_tops, size)
        min_band = bisect_left(self._band_tops, -(-size * self._shared // self._of))
        for band in range(min_band, own_band + 1):
            max_match_size = (
                self._largest_partner(size)
                if band == own_band
                else self._band_tops[band]
            )
            if max_distance := self._most_differences(size, max_match_size):
                yield self._sign_in_band(elements, band, max_distance)

    def _sign_in_band(
        self, elements: np.ndarray, band: int, max_distance: int
    ) -> BandSignatures:
        max_size = self._band_tops[band]
        max_band_distance = self._most_differences(
            max_size, self._largest_partner(max_size)
        )
        min_partitions = max_band_distance / (_MAX_DIFFERENCES + 1)
        n_parts = (
            int(min_partitions * _SURPLUS_FACTOR) + _SURPLUS_PARTITIONS
        ) * _NUM_PARTS

        part_hashes = np.zeros(n_parts, np.uint64)
        np.add.at(
            part_hashes, ((elements >> 32) * n_parts >> 32).view(np.int64), elements
        )
        part_hashes = part_hashes.reshape(_NUM_PARTS, -1)
        subset_hashes = part_hashes[_SUBSETS].sum(axis=1).ravel()
        subset_ids = np.arange(
            band << 40, (band << 40) + len(subset_hashes), dtype=np.uint64
        )
        signatures = mix64(subset_hashes + subset_ids * STRIDE)

        # Minimum number of element differences needed to change every non-empty signature.
        min_edits = np.minimum(
            (part_hashes != 0).sum(axis=0), _MAX_DIFFERENCES + 1
        ).sum()
        if min_edits <= max_distance:
            return BandSignatures(band, signatures, 0)
        return BandSignatures(
            band, signatures[subset_hashes != 0], int(min_edits) - max_distance - 1
        )

    def _largest_partner(self, size: int) -> int:
        return size * self._of // self._shared

    def _most_differences(self, size: int, other_size: int) -> int:
        return (
            (size + other_size) * (self._of - self._shared) // (self._of + self._shared)
        )
