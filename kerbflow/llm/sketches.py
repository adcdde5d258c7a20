"""Bottom-k sketches of shingle sets, and similarity search within a bounded group of texts."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from kerbflow.llm import batches

# Sequences of this many words rarely match by chance, regardless of corpus size.
_LIST_KEY_WORDS = 5
_LISTS_PER_BATCH = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if the Jaccard similarity of their shingle sets is at least `percent`.

    A sketch holds the `sketch_size` smallest hashes of a set. Each sketch-based filter is tuned to a false
    negative rate of about `miss_chance` for pairs exactly at the threshold, and lower for pairs above it.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_chance: float = 1e-7

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be above 0 and at most 100 percent"
            )
        if not self.sure_agreements(self.key_values):
            raise ValueError(
                f"sketches of {self.sketch_size} are too small for a similarity of {self.percent}%"
            )

    @property
    def key_values(self) -> int:
        """Number of consecutive sketch values per posting key: one, unless shingles are too short to be selective."""
        max_run_length = 99 // max(100 - self.percent, 1)
        return min(math.ceil(_LIST_KEY_WORDS / self.shingle_words), max_run_length)

    def sure_agreements(self, width: int) -> int:
        """Return a lower bound on the number of runs of `width` shared values in two similar sets' union sketch.

        The bound fails with probability at most `miss_chance`.
        """
        match_prob = self.percent / 100
        # Indexed by current run length (capped at width - 1) and number of runs so far.
        state_probs = np.zeros((width, self.sketch_size + 1))
        state_probs[-1, 0] = 1
        for _ in range(self.sketch_size):
            next_probs = np.vstack(
                [
                    (1 - match_prob) * state_probs.sum(axis=0),
                    match_prob * state_probs[:-1],
                ]
            )
            next_probs[-1, 1:] += match_prob * state_probs[-1, :-1]
            state_probs = next_probs
        return int(
            np.searchsorted(
                np.cumsum(state_probs.sum(axis=0)), self.miss_chance, side="right"
            )
        )


class Shingles:
    """Shingle sets for a batch of ASCII-lowercased texts. A text shorter than `width` words is a single shingle."""

    def __init__(self, texts: pa.Array, width: int):
        self._words, self._bounds = batches.split_words(pc.ascii_lower(texts))
        self._width = width

    def hashed(self) -> list[np.ndarray]:
        """Return each text's shingle set as sorted hashes, stable across batches. A sketch is a prefix of these."""
        return self._sets(batches.hash_words(self._words), batches.tuple_hashes)

    def numbered(self) -> list[np.ndarray]:
        """Return each text's shingle set as small integer ids that are collision-free within the batch."""

        def factorize_shingles(columns: Iterable[np.ndarray]) -> np.ndarray:
            return reduce(
                lambda acc, column: pd.factorize(acc << 32 | column)[0], columns
            )

        return self._sets(
            self._words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1,
            factorize_shingles,
        )

    def _sets(
        self, words: np.ndarray, combine: Callable[[Iterable[np.ndarray]], np.ndarray]
    ) -> list[np.ndarray]:
        lengths = np.diff(self._bounds)
        padding = self._width - 1
        counts = np.maximum(lengths - padding, np.minimum(lengths, 1))
        padded = np.insert(words, np.repeat(self._bounds[1:], padding), 0)
        starts = batches.concat_ranges(
            self._bounds[:-1] + padding * np.arange(len(lengths)), counts
        )
        shingles = combine(padded[offset:][starts] for offset in range(self._width))
        sorted_shingles = map(np.sort, np.split(shingles, np.cumsum(counts[:-1])))
        return [values[batches.run_bounds(values)[:-1]] for values in sorted_shingles]


def build_posting_keys(
    sets: Sequence[np.ndarray], similarity: SimilarityConfig
) -> pa.ListArray:
    """Return each set's posting keys: every sketch value hashed with up to `key_values - 1` preceding values."""
    sketches = [values[: similarity.sketch_size] for values in sets]
    lengths = np.array([len(sketch) for sketch in sketches])
    values = np.concatenate(sketches)
    positions = batches.concat_ranges(np.zeros_like(lengths), lengths)
    keys = batches.tuple_hashes(
        np.roll(values, lag) * (positions >= lag)
        for lag in range(similarity.key_values)
    )
    return batches.to_list_array(
        keys.view(np.int64), batches.lengths_to_bounds(lengths)
    )


def estimate_similarities(sets: Sequence[np.ndarray], sketch_size: int) -> np.ndarray:
    """Estimate pairwise Jaccard similarity of non-empty sets as the fraction of shared values in their union sketch.

    Two sketches determine the union up to the smaller of their maximum values, and that whole range is used.
    """
    sketches = [values[:sketch_size] for values in sets]
    max_hash = np.iinfo(np.uint64).max
    cutoffs = np.array(
        [
            values[sketch_size - 1] if len(values) > sketch_size else max_hash
            for values in sets
        ],
        np.uint64,
    )
    sample_sizes = np.array(
        [np.searchsorted(sketch, cutoffs, side="right") for sketch in sketches],
        np.float32,
    )
    overlaps = _count_sketch_overlaps(sketches)
    return overlaps / (sample_sizes + sample_sizes.T - overlaps)


def _count_sketch_overlaps(sketches: Sequence[np.ndarray]) -> np.ndarray:
    """Count the values shared by each pair of different sketches, using one posting list per value."""
    list_ids = pd.factorize(np.concatenate(sketches))[0]
    is_shared = np.bincount(list_ids) > 1
    in_shared_list = is_shared[list_ids]
    sketch_ids = batches.parent_indices([len(sketch) for sketch in sketches])[
        in_shared_list
    ]
    list_ids = (np.cumsum(is_shared) - 1)[list_ids[in_shared_list]]
    n_lists = is_shared.sum()

    overlaps = np.zeros((len(sketches), len(sketches)), np.float32)
    for start in range(0, n_lists, _LISTS_PER_BATCH):
        membership = np.zeros(
            (min(_LISTS_PER_BATCH, n_lists - start), len(sketches)), np.float32
        )
        in_batch = (list_ids >= start) & (list_ids < start + _LISTS_PER_BATCH)
        membership[list_ids[in_batch] - start, sketch_ids[in_batch]] = 1
        overlaps += membership.T @ membership
    return overlaps


def verify_candidate_pairs(
    sets: Sequence[np.ndarray],
    is_candidate: np.ndarray,
    components: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, int]]:
    """Check candidate pairs by exact Jaccard similarity and yield the matches that merge two components.

    Pairs that are already connected are skipped, so n copies of a text need only n comparisons.
    """
    components = components.copy()
    sizes = np.array([len(shingles) for shingles in sets])
    in_current_set = np.zeros(max(shingles[-1] for shingles in sets) + 1, bool)
    for i, current_set in enumerate(sets):
        candidates = (
            np.flatnonzero(is_candidate[i, i:] & (components[i:] != components[i])) + i
        )
        if not len(candidates):
            continue
        in_current_set[current_set] = True
        matches = in_current_set[np.concatenate([sets[j] for j in candidates])]
        in_current_set[current_set] = False
        overlaps = np.add.reduceat(
            matches, batches.lengths_to_bounds(sizes[candidates])[:-1], dtype=np.int64
        )
        for j in candidates[
            100 * overlaps >= percent * (sizes[i] + sizes[candidates] - overlaps)
        ]:
            if components[j] != components[i]:
                components[components == components[j]] = components[i]
                yield i, j
