"""Find word pairs at edit distance 1 in a sorted list, using banded dynamic programming.

Each word is a query that scans the candidates after it. A row of the edit matrix depends only on a
prefix of the candidate, so rows up to its longest common prefix (LCP) with the previous word are
reused. Only the three cells around the diagonal can be within distance 1, so each row stores just
that band. Once the whole band exceeds 1, no word with that prefix can match, and the scan prunes
their range. The scan is vectorized across all queries.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from forumlake.llm.hashing import positions_within_runs

# Padding cells per word, so that the band can extend past either end.
_PADDING = 4
_NO_LETTER = -1
_BAND_OFFSETS = np.arange(3)[:, None]


class SortedWordLists:
    """Concatenated lists of distinct words, each sorted by code point.

    Each word has one cell per prefix length, holding the last character of that prefix.
    """

    def __init__(self, list_ids: np.ndarray, words: Sequence[str]) -> None:
        self._lengths = np.fromiter(map(len, words), np.int64, len(words))
        n_cells = self._lengths + _PADDING
        self._starts = np.cumsum(n_cells) - n_cells
        word_ids = np.repeat(np.arange(len(words)), n_cells)
        depths = positions_within_runs(n_cells)
        is_letter = (depths > 0) & (depths <= self._lengths[word_ids])
        self._letters = np.full(len(word_ids), _NO_LETTER, np.int32)
        self._letters[is_letter] = np.frombuffer(
            "".join(words).encode("utf-32-le"), np.int32
        )
        word_ids = word_ids[is_letter]
        depths = depths[is_letter]

        # An LCP of -1 marks the start of a list, and the end of the last one.
        self._lcps = np.append(self._lengths, -1)
        prev_word_letters = self._letters.take(
            self._starts[word_ids - 1] + depths, mode="clip"
        )
        is_mismatch = prev_word_letters != self._letters[is_letter]
        np.minimum.at(self._lcps, word_ids[is_mismatch], depths[is_mismatch] - 1)
        self._lcps[np.flatnonzero(np.append(True, list_ids[1:] != list_ids[:-1]))] = -1

        sort_keys = depths * len(words) + word_ids
        range_ends = np.sort(sort_keys[self._lcps[word_ids + 1] < depths])
        self._after_range = np.zeros(len(is_letter), np.int64)
        last_in_range = range_ends[range_ends.searchsorted(sort_keys)] - depths * len(
            words
        )
        self._after_range[is_letter] = last_in_range + 1

    def near_pairs(self) -> tuple[np.ndarray, int]:
        """Return same-list word index pairs at edit distance 1, and the DP row count."""
        # Initialize each query's DP rows as if it had just been compared with itself.
        dp_rows = np.tile(np.array([[1], [0], [1]], np.int8), len(self._letters))
        queries = np.flatnonzero(self._lcps[1:] >= 0)
        candidates = queries + 1
        depths = self._lcps[candidates]
        pairs, n_rows = [np.empty((2, 0), np.int64)], 0

        while len(queries):
            cells = self._starts[queries] + depths
            band = dp_rows.take(cells, axis=1)
            at_word_end = depths == self._lengths[candidates]
            band_column = self._lengths[queries] - depths + 1
            completed = np.flatnonzero(
                at_word_end & (band_column >= 0) & (band_column <= 2)
            )
            matches = completed[band[band_column[completed], completed] == 1]
            pairs.append(np.stack([queries[matches], candidates[matches]]))

            prefixes = self._starts[candidates] + depths + 1
            band = _next_band(
                band, self._letters[cells + _BAND_OFFSETS] != self._letters[prefixes]
            )
            dp_rows[:, cells + 1] = band
            n_rows += len(queries)
            should_prune = band.min(axis=0) > 1
            next_candidates = np.where(
                should_prune, self._after_range[prefixes], candidates
            )
            candidates = np.where(at_word_end, candidates + 1, next_candidates)
            depths = np.where(
                at_word_end | should_prune, self._lcps[candidates], depths + 1
            )

            in_list = depths >= 0
            queries = queries[in_list]
            candidates = candidates[in_list]
            depths = depths[in_list]
        return np.concatenate(pairs, axis=1), n_rows


def _next_band(band: np.ndarray, is_mismatch: np.ndarray) -> np.ndarray:
    """Compute the next DP band as the minimum cost via the diagonal, upper or left cell."""
    costs = band + is_mismatch
    np.minimum(costs[:2], band[1:] + 1, out=costs[:2])
    np.minimum(costs[1:], costs[:2] + 1, out=costs[1:])
    return costs
