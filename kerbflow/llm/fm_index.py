"""FM-index over one shard of texts, with matching statistics computed by backward search.

See Ohlebusch, Gog and Kügel, "Computing matching statistics and maximal exact matches on compressed
full-text indexes", 2010.
"""

import numpy as np

from kerbflow.llm.batches import lengths_to_bounds
from kerbflow.llm.suffixes import build_suffix_array

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A sequence stored as one packed bit vector per symbol bit, in the level-wise (wavelet matrix) layout."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels = []
        for bit in range(max(n_symbols - 1, 1).bit_length()):
            bits = (symbols >> bit & 1).astype(bool)
            padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
            words = np.packbits(padded, bitorder="little").view("<u8")
            word_ranks = lengths_to_bounds(np.bitwise_count(words))
            self._levels.append((words, word_ranks, len(symbols) - word_ranks[-1]))
            symbols = symbols[np.argsort(bits, kind="stable")]

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the total count of smaller symbols plus equal symbols before each position."""
        for bit, (words, word_ranks, n_zeros) in enumerate(self._levels):
            word_index = positions >> 6
            ranks = word_ranks[word_index] + np.bitwise_count(
                words[word_index] & _LOW_BIT_MASKS[positions & 63]
            )
            positions = np.where(symbols >> bit & 1, n_zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """Index of texts with symbols below `n_symbols`, stored as a wavelet tree of their Burrows-Wheeler transform.

    It also stores the longest common prefix (LCP) array, capped at `longest`, and each entry's enclosing
    interval, so a failed search can fall back to a shorter match instead of restarting.
    """

    def __init__(
        self, symbols: np.ndarray, bounds: np.ndarray, n_symbols: int, longest: int
    ):
        n_texts = len(bounds) - 1
        # Append a unique terminator to each text so that matches can't cross text boundaries.
        concatenated = np.insert(symbols + n_texts, bounds[1:], np.arange(n_texts))
        suffix_array = build_suffix_array(concatenated)
        self._longest = longest
        self._transform = WaveletTree(
            np.maximum(concatenated[suffix_array - 1] - n_texts + 1, 0), n_symbols + 1
        )
        self._shared = _build_lcp_array(concatenated, suffix_array, longest)
        self._enclosing = _find_enclosing_intervals(self._shared)

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query position, capped at `longest`.

        A match for text i must occur at least `min_counts[i]` times in the index. All query texts are scanned
        backwards together in one vectorised loop.
        """
        lengths = np.zeros(len(symbols), np.int32)
        starts, positions = bounds[:-1], bounds[1:] - 1
        matched = np.zeros(len(positions), np.int64)
        intervals = self._enclosing[:, matched].astype(np.int64)
        while (active := positions >= starts).any():
            starts = starts[active]
            positions = positions[active]
            min_counts = min_counts[active]
            matched = matched[active]
            intervals = intervals[:, active]
            next_intervals = self._transform.sorted_places(
                symbols[positions] + 1, intervals
            )
            can_extend = next_intervals[1] - next_intervals[0] >= min_counts
            should_advance = can_extend | (matched == 0)

            max_lcp_boundary = np.where(
                self._shared[intervals[0]] >= self._shared[intervals[1]],
                intervals[0],
                intervals[1],
            )
            intervals = np.where(
                can_extend, next_intervals, self._enclosing[:, max_lcp_boundary]
            )
            matched = np.where(can_extend, matched + 1, self._shared[max_lcp_boundary])
            lengths[positions] = matched
            positions = positions - should_advance
        return np.minimum(lengths, self._longest)


def _build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, longest: int
) -> np.ndarray:
    """Return the LCP lengths of adjacent suffix array entries, capped at `longest`, with 0 at both ends."""
    lcp = np.zeros(len(suffix_array) + 1, np.min_scalar_type(longest))
    indices = np.arange(1, len(suffix_array))
    left = suffix_array[:-1]
    right = suffix_array[1:]
    for depth in range(longest):
        equal = symbols[depth:][left] == symbols[depth:][right]
        lcp[indices[~equal]] = depth
        indices = indices[equal]
        left = left[equal]
        right = right[equal]
    lcp[indices] = longest
    return lcp


def _find_enclosing_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return the indices of each LCP entry's previous and next smaller values, or the full range if it is 0."""
    enclosing = np.zeros((2, len(lcp)), np.int32)
    enclosing[1] = len(lcp) - 1
    for depth in range(1, int(lcp.max()) + 1):
        indices = np.flatnonzero(lcp == depth)
        smaller = np.flatnonzero(lcp < depth)
        next_smaller = np.searchsorted(smaller, indices)
        enclosing[:, indices] = smaller[next_smaller - 1], smaller[next_smaller]
    return enclosing
