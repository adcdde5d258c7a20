"""Vectorized array utilities for a task's Arrow batches.

Variable-length sequences are stored as a flat array with offsets `bounds`: sequence i is `flat[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from kerbflow.llm.columns import WHITESPACE_CHARS

# Target bytes of text per slice. Intermediate arrays use a few dozen times as much memory.
SLICE_BYTES = 2 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about `size` bytes of `text` each."""
    for batch in filter(len, batches):
        slice_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // size
        for start, end in pairwise(run_bounds(slice_ids)):
            yield batch.slice(start, end - start)


def slice_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Like `slice_batches`, but keep rows with the same integer `key` together. Input must be sorted by `key`."""
    buffered, buffered_bytes = [], 0
    for batch in slice_batches(batches, max(1, size // 4)):
        if buffered_bytes >= size:
            group_end = np.searchsorted(
                batch[key].to_numpy(), buffered[-1][key][-1].as_py(), side="right"
            )
            if group_end < len(batch):
                yield pa.concat_batches([*buffered, batch.slice(0, group_end)])
                buffered = []
                buffered_bytes = 0
                batch = batch.slice(group_end)
        buffered.append(batch)
        buffered_bytes += batch["text"].nbytes
    if buffered:
        yield pa.concat_batches(buffered)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent sequence index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def to_list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their bounds. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(
    texts: pa.Array, separators: str = WHITESPACE_CHARS
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts on the ASCII `separators`, returning a flat array of words and the bounds of each text's words."""
    data, bounds = text_bytes(texts)
    is_word_byte = np.frombuffer(
        data.tobytes().translate(
            bytes(chr(byte) not in separators for byte in range(256))
        ),
        bool,
    )
    follows_boundary = np.concatenate([[True], ~is_word_byte])
    follows_boundary[bounds] = True
    starts = np.flatnonzero(is_word_byte & follows_boundary[:-1])
    precedes_boundary = np.concatenate([~is_word_byte, [True]])
    precedes_boundary[bounds] = True
    ends = np.flatnonzero(is_word_byte & precedes_boundary[1:]) + 1
    return to_binary_array(
        data[is_word_byte], lengths_to_bounds(ends - starts)
    ), np.searchsorted(starts, bounds)


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash per word that is deterministic across processes."""
    encoded = words.dictionary_encode()
    dictionary_hashes = pd.util.hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    return dictionary_hashes[encoded.indices.to_numpy()]


def tuple_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine several hash columns into one well-mixed hash per row. The result depends on column order."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = hashes * _GOLDEN + column
    hashes = (hashes ^ hashes >> 30) * _FIRST_MIXER
    hashes = (hashes ^ hashes >> 27) * _SECOND_MIXER
    return hashes ^ hashes >> 31


class CachedWordEncoder:
    """Tokenizer that caches the token ids of each distinct word, since most words in a task are repeats.

    `word_starts` marks the bytes at which the tokenizer always begins a new token, and `encode_words` returns
    the token ids of the spans between them. The cache holds at most about `memory` words.
    """

    def __init__(
        self,
        word_starts: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.ListArray],
        memory: int = 500_000,
    ):
        self._word_starts = word_starts
        self._encode_words = encode_words
        self._memory = memory
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, bounds = text_bytes(texts)
        is_boundary = np.append(self._word_starts(data), True)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        token_ids = self._look_up(words.dictionary).take(words.indices)
        return to_list_array(
            token_ids.values,
            token_ids.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)],
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        if len(self._places) > self._memory:
            self._forget()
        word_to_index = self._places
        indices = np.array(
            [
                word_to_index.setdefault(word, len(word_to_index))
                for word in distinct_words.to_numpy(False)
            ],
            np.int64,
        )
        cache_misses = pa.record_batch(
            {
                "text": distinct_words.filter(indices >= len(self._ids)).cast(
                    pa.large_string()
                )
            }
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._encode_words(batch["text"])
                    for batch in slice_batches([cache_misses])
                ),
            ]
        )
        return self._ids.take(indices)

    def _forget(self) -> None:
        self._places, self._ids = {}, pa.array([], pa.list_(pa.int32()))
