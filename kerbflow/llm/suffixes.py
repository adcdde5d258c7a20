"""Suffix arrays over the integer symbols of one batch."""

import numpy as np


def build_suffix_array(symbols: np.ndarray, depth: float = np.inf) -> np.ndarray:
    """Return the start positions of the suffixes, sorted by at least their first `depth` symbols.

    Symbols must be small non-negative integers. The first round sorts by as many symbols as can be packed
    into one integer. Each later round doubles the prefix length for the suffixes that are still tied
    (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """
    size = len(symbols)
    codes = np.cumsum(np.bincount(symbols) > 0)
    bits_per_symbol = int(codes.max(initial=1)).bit_length()
    prefix_length = 63 // bits_per_symbol
    padded = np.concatenate([codes[symbols], np.zeros(prefix_length, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + size]

    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while len(tied):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        starts = suffix_array[tied][sort_order]
        suffix_array[tied] = starts
        if prefix_length >= depth:
            break
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[starts] = np.maximum.accumulate(np.where(is_group_start[:-1], tied, 0)) + 1
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = (
            rank[starts] * (size + 1) + rank[np.minimum(starts + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def find_occurrence_ranges(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    patterns: np.ndarray,
    bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each pattern, the range [`low`, `high`) of `suffix_array` whose suffixes start with it.

    The binary search is vectorised across all patterns and advances one symbol at a time.
    """
    lengths = np.diff(bounds)
    padded = np.append(symbols, -1)
    low = np.zeros(len(lengths), np.int64)
    high = np.full(len(lengths), len(symbols))

    def find_lower_bound(
        symbol: np.ndarray, depth: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        while len(pending := np.flatnonzero(left < right)):
            middle = (left[pending] + right[pending]) >> 1
            below_target = padded[suffix_array[middle] + depth] < symbol[pending]
            left[pending[below_target]] = middle[below_target] + 1
            right[pending[~below_target]] = middle[~below_target]
        return left

    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero((lengths > depth) & (low < high))
        targets = patterns[bounds[active] + depth]
        low[active] = find_lower_bound(targets, depth, low[active], high[active])
        high[active] = find_lower_bound(targets + 1, depth, low[active], high[active])
    return low, high
