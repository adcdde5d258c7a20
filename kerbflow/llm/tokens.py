"""Tokenizing documents with a `tokenizers` file and cutting them into pieces that fit a training sequence."""

import os
import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from kerbflow.llm import batches
from kerbflow.llm.corpus import select_texts_by_id

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
ID_TYPE = np.dtype("<u4")

# The bytes with which a white-space character can begin in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes(
    [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_WORDS_PER_BATCH = 2_000


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    size: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Per piece: `doc_id`, `piece` from 0, its `start` in the document, `length`, and `ids` as little-endian uint32.

    A document is its tokens and then `end_id`, so a null or empty text is one token. Only one of more than
    `size` tokens is cut, into pieces of that size of which the first may be shorter. Special tokens spelt out
    in a text are ordinary text. The tokenizer's file is read here and sent to the executors.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )
    return select_texts_by_id(docs).mapInArrow(
        partial(_chunk_partition, definition=definition, size=size, end_id=end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def make_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    """A function from texts to their ids. A plain byte-level tokenizer is asked about each different word once."""
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_whole(texts: pa.Array) -> pa.ListArray:
        ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(ids, pa.list_(pa.int32()))

    if not _is_plain_byte_level(tokenizer):
        return encode_whole
    token_bytes = np.array(
        [
            len(tokenizer.id_to_token(number) or "")
            for number in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_words(words: pa.Array) -> pa.ListArray:
        listed = words.to_numpy(zero_copy_only=False).tolist()
        portions = (
            listed[first : first + _WORDS_PER_BATCH]
            for first in range(0, len(listed), _WORDS_PER_BATCH)
        )
        encodings = (
            tokenizer.encode_batch_fast([some], True, add_special_tokens=False)[0]
            for some in portions
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return batches.to_list_array(
            ids,
            np.searchsorted(
                batches.lengths_to_bounds(token_bytes[ids]),
                batches.text_bytes(words)[1],
            ),
        )

    return batches.CachedWordEncoder(_word_starts, encode_words)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or not isinstance(
        splitter, pre_tokenizers.ByteLevel
    ):
        return False
    adds_words = not all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    return splitter.use_regex and not splitter.add_prefix_space and not adds_words


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Where byte-level splitting always cuts: before the last white space of a run and after a word's letters."""

    def is_among(members: bytes) -> np.ndarray:
        return np.frombuffer(
            data.tobytes().translate(bytes(byte in members for byte in range(256))),
            bool,
        )

    starts = np.zeros(len(data), bool)
    starts[:-1] = is_among(b" \n")[:-1] & ~is_among(_WHITESPACE_LEAD_BYTES)[1:]
    starts[1:] |= (
        is_among(string.ascii_letters.encode())[:-1]
        & is_among(string.punctuation.encode())[1:]
    )
    return starts


def _chunk_partition(
    rows: Iterator[pa.RecordBatch], definition: Broadcast, size: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # A task has one core; left alone, the tokenizer would start a thread for each of the machine's.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = make_text_encoder(Tokenizer.from_buffer(definition.value))
    for batch in batches.slice_batches(rows):
        tokens = encode(batch["text"])
        ids = np.insert(
            tokens.values.to_numpy(), tokens.offsets.to_numpy()[1:], end_id
        ).astype(ID_TYPE)
        lengths = tokens.value_lengths().to_numpy().astype(np.int64) + 1
        n_pieces = -(-lengths // size)
        document = batches.parent_indices(n_pieces)
        piece = batches.concat_ranges(np.zeros_like(n_pieces), n_pieces)
        end = lengths[document] - (n_pieces[document] - 1 - piece) * size
        start = np.maximum(end - size, 0)
        piece_ids = batches.to_binary_array(
            ids.view(np.uint8),
            batches.lengths_to_bounds(end - start) * ID_TYPE.itemsize,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(document),
                "piece": piece.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": piece_ids.cast(pa.binary()),
            }
        )
