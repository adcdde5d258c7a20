"""Encode and decode documents with a SentencePiece model.

Each task matches the vocabulary against a suffix array of its batch; see `piece_lattice`. Words already in
the task's cache are excluded from the batch. The SentencePiece library is only used to normalise the text.
"""

import os
import re
from collections.abc import Collection, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from kerbflow.llm import batches
from kerbflow.llm.corpus import select_texts_by_id
from kerbflow.llm.piece_lattice import PieceLattice, to_code_points

SPACE_MARK = "▁"

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def encode_documents(
    docs: DataFrame, model_path: str | os.PathLike, read_back: bool = False
) -> DataFrame:
    """Return `doc_id` and token `ids` for each row, plus the round-tripped text as `decoded` if `read_back` is set.

    Null or empty text produces no ids. The model must be unigram or BPE, with no user-defined or unused pieces.
    The model file is read on the driver and broadcast to the executors.
    """
    schema = "doc_id long, ids array<int>" + (", decoded string" if read_back else "")
    return select_texts_by_id(docs).mapInArrow(
        partial(_encode, model=_broadcast_model(docs, model_path), read_back=read_back),
        schema,
    )


def decode_documents(encoded_df: DataFrame, model_path: str | os.PathLike) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`.

    Null lists, null ids and control ids produce no text. Out-of-vocabulary ids decode to the unknown piece,
    and invalid UTF-8 to U+FFFD. As always with SentencePiece, a "▁" in the original text becomes a space.
    """
    ids = F.coalesce(F.array_compact("ids"), F.array()).alias("ids")
    ids_df = encoded_df.select(F.col("doc_id").cast("long"), ids)
    return ids_df.mapInArrow(
        partial(_decode_partition, model=_broadcast_model(encoded_df, model_path)),
        "doc_id long, text string",
    )


class PieceCodec:
    """Encodes and decodes Arrow arrays with a serialized SentencePiece model."""

    def __init__(self, serialized_model: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized_model)
        spec = model.trainer_spec
        has_unsupported_pieces = any(
            piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces
        )
        if has_unsupported_pieces or spec.model_type not in (spec.UNIGRAM, spec.BPE):
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )

        scores = {
            piece.piece: piece.score
            for piece in model.pieces
            if piece.type == piece.NORMAL
        }
        piece_to_id = {
            piece.piece: piece_id for piece_id, piece in enumerate(model.pieces)
        }
        self._lattice = PieceLattice(scores, spec.model_type == spec.BPE)
        self._ids = np.array([*map(piece_to_id.get, scores), spec.unk_id], np.int32)
        self._byte_ids = (
            np.array([piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)])
            if spec.byte_fallback
            else None
        )
        self._surfaces = pa.array(
            [_surface_bytes(piece, spec.unk_surface) for piece in model.pieces],
            pa.large_binary(),
        )
        self._added_space = " " if model.normalizer_spec.add_dummy_prefix else ""
        self._normalise = SentencePieceProcessor(model_proto=serialized_model).normalize
        self._spans_words = any(
            re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in scores
        )
        self._is_seam = _build_safe_split_table(scores, spec.byte_fallback)
        self._encode = batches.CachedWordEncoder(self._sure_cuts, self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encode(
            pa.array(map(self._normalise, texts.to_pylist()), pa.large_string())
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        flat_ids = ids.flatten().to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._ids[-1]
        )
        data, piece_bounds = batches.text_bytes(self._surfaces.take(flat_ids))
        doc_bytes = batches.to_binary_array(
            data,
            piece_bounds[batches.lengths_to_bounds(ids.value_lengths().to_numpy())],
        )
        texts = (
            text.decode(errors="replace").removeprefix(self._added_space)
            for text in doc_bytes.to_pylist()
        )
        return pa.array(texts, pa.string())

    def _sure_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a new piece regardless of context."""
        is_boundary = (
            np.zeros(len(data), bool) if self._spans_words else _word_starts(data)
        )
        is_boundary[1:] |= self._is_seam.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_boundary

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points = to_code_points(batches.text_bytes(words)[0].tobytes().decode())
        bounds = batches.lengths_to_bounds(pc.utf8_length(words).to_numpy())
        pieces, starts = self._lattice.segment(code_points, bounds)
        is_unknown = pieces == self._lattice.unknown
        if self._byte_ids is None:
            # Collapse consecutive unknown characters into a single unknown piece.
            id_counts = ~(is_unknown & np.roll(is_unknown, 1)) | np.isin(starts, bounds)
            ids = self._ids[pieces[id_counts]]
        else:
            id_counts = 1 + is_unknown * np.searchsorted(
                _UTF8_LENGTH_THRESHOLDS, code_points[starts], side="right"
            )
            ids = np.repeat(self._ids[pieces], id_counts)
            fallback_bytes = (
                code_points[starts[is_unknown]].tobytes().decode("utf-32-le").encode()
            )
            ids[np.repeat(is_unknown, id_counts)] = self._byte_ids[
                np.frombuffer(fallback_bytes, np.uint8)
            ]
        return batches.to_list_array(
            ids, batches.lengths_to_bounds(id_counts)[np.searchsorted(starts, bounds)]
        )


def _surface_bytes(piece, unk_surface: str) -> bytes:
    if piece.type == piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    return (
        {piece.CONTROL: "", piece.UNKNOWN: unk_surface}
        .get(piece.type, piece.piece.replace(SPACE_MARK, " "))
        .encode()
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a run of space marks."""
    first, second, third = SPACE_MARK.encode()
    is_space_mark = np.zeros(len(data) + 3, bool)
    is_space_mark[3:-2] = (
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return is_space_mark[3:] & ~is_space_mark[:-3]


def _build_safe_split_table(pieces: Collection[str], byte_fallback: bool) -> np.ndarray:
    """Build a lookup table of the (byte, next ASCII character) pairs that occur in no piece and are safe to split.

    Without `byte_fallback`, consecutive unknown characters are merged, so splitting before one is not safe.
    """
    is_safe_split = np.zeros((256, 256), bool)
    is_safe_split[:, :128] = [
        byte_fallback or chr(byte) in pieces for byte in range(128)
    ]
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_safe_split[pair] = False
    return is_safe_split


def _broadcast_model(rows: DataFrame, model_path: str | os.PathLike) -> Broadcast:
    return rows.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


def _encode(
    rows: Iterator[pa.RecordBatch], model: Broadcast, read_back: bool
) -> Iterator[pa.RecordBatch]:
    codec = PieceCodec(model.value)
    for batch in batches.slice_batches(rows):
        encoded = pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
        )
        yield (
            encoded.append_column("decoded", codec.decode(encoded["ids"]))
            if read_back
            else encoded
        )


def _decode_partition(
    rows: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    codec = PieceCodec(model.value)
    for batch in rows:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
        )
