import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from kerbflow.llm import queries
from kerbflow.llm.batches import lengths_to_bounds
from kerbflow.llm.piece_lattice import PieceLattice, to_code_points
from kerbflow.llm.sentence_pieces import PieceCodec, decode_documents, encode_documents
from kerbflow.llm.suffixes import find_occurrence_ranges, build_suffix_array
from tests.llm.support import (
    assert_rows_equal,
    documents,
    edge_case_rows,
    sha256,
    read_document_rows,
)


@pytest.fixture(scope="module")
def model_path():
    return queries.get_tokenizer_path(queries.SENTENCE_PIECE_FILE)


def tokenizer_edge_case_rows(processor):
    """Generate rows with concatenated vocabulary pieces, repeated characters and out-of-vocabulary characters."""
    rng = random.Random(0)
    fragments = [
        processor.id_to_piece(rng.randrange(259, len(processor))).replace("▁", " ")
        for _ in range(3000)
    ]
    fragments += [
        " ",
        "  ",
        "\n",
        "-",
        "=",
        "aa",
        "𠜎",
        "\u0378",
        "<s>",
        "<0x41>",
    ] * 100
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    texts += [character * length for character in " -.a" for length in range(1, 70)]
    return list(enumerate(texts))


def brute_force_merge(text, scores):
    symbols = list(text)
    while merges := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        _, i = min(merges)
        symbols[i] += symbols.pop(i + 1)
    return symbols


def test_suffix_array_ranges_contain_all_occurrences():
    rng = random.Random(0)
    text = "".join(rng.choices("001", k=300)) + "0" * 100
    patterns = [
        "".join(rng.choices("0012", k=rng.randint(1, 7))) for _ in range(100)
    ] + ["0" * 70]
    text_symbols, pattern_symbols = (
        np.array(list(map(int, digits))) for digits in (text, "".join(patterns))
    )
    suffix_array = build_suffix_array(text_symbols)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    ranges = find_occurrence_ranges(
        text_symbols,
        suffix_array,
        pattern_symbols,
        lengths_to_bounds(list(map(len, patterns))),
    )
    for pattern, low, high in zip(patterns, *ranges):
        assert sorted(suffix_array[low:high]) == [
            i for i in range(len(text)) if text.startswith(pattern, i)
        ]


def test_lattice_segmentation_matches_bpe_with_ties_and_unreachable_pieces():
    rng = random.Random(1)
    candidate_pieces = [
        "".join(letters)
        for length in range(2, 6)
        for letters in product("ab", repeat=length)
    ]
    for _ in range(300):
        scores = {
            piece: -rng.randrange(5)
            for piece in ["a", "b", *rng.sample(candidate_pieces, 35)]
        }
        text, vocabulary = "".join(
            rng.choices("aaaabbb?", k=50) + rng.choices("aab", k=250)
        ), [*scores, "?"]
        piece_ids, _ = PieceLattice(scores, is_bpe=True).segment(
            to_code_points(text), np.array([0, 50, 50, 300])
        )
        expected = brute_force_merge(text[:50], scores) + brute_force_merge(
            text[50:], scores
        )
        assert [vocabulary[piece_id] for piece_id in piece_ids] == expected


def test_encodes_very_long_words(model_path):
    texts = ["a" * 300_001, "-" * 100_003, "abc" * 100_000]
    ids = PieceCodec(model_path.read_bytes()).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=str(model_path)).encode(
        texts
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, model_path):
    processor = SentencePieceProcessor(model_file=str(model_path))
    rows = edge_case_rows() + tokenizer_edge_case_rows(processor)
    encoded_df = encode_documents(documents(spark, rows), model_path)
    assert_rows_equal(
        encoded_df, [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    )
    assert_rows_equal(
        decode_documents(encoded_df, model_path),
        [(doc_id, text or "") for doc_id, text in rows],
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_token_ids_match_sentencepiece(
    spark, model_path, tmp_path, byte_fallback
):
    """Reuse the model's vocabulary with synthetic integer scores to avoid rounding errors when summing."""
    model = sentencepiece_model_pb2.ModelProto.FromString(model_path.read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -1 - piece_id % 7
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())

    processor = SentencePieceProcessor(model_file=str(path))
    rows = tokenizer_edge_case_rows(processor)
    expected = [
        (doc_id, ids := processor.encode(text), processor.decode(ids))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        encode_documents(documents(spark, rows), path, read_back=True), expected
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model_path):
    rows = [
        (1, None),
        (2, []),
        (None, [1, 272, None, 2]),
        (4, [272, 258]),
        (5, [272, -1, 32_000]),
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model_path
    )
    assert_rows_equal(
        decoded_df,
        [(1, ""), (2, ""), (None, "the"), (4, "the\ufffd"), (5, "the ⁇  ⁇ ")],
    )


def test_handles_empty_input_and_rejects_unsupported_model(spark, model_path):
    assert_rows_equal(
        decode_documents(
            encode_documents(documents(spark, []), model_path), model_path
        ),
        [],
    )
    model = sentencepiece_model_pb2.ModelProto.FromString(model_path.read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.WORD
    with pytest.raises(ValueError, match="only unigram and BPE"):
        PieceCodec(model.SerializeToString())


def test_sample_documents_match_sentencepiece_and_round_trip(spark, sample, model_path):
    processor = SentencePieceProcessor(model_file=str(model_path))
    expected = [
        (doc_id, ids := processor.encode(text), len(ids), sha256(text))
        for doc_id, text in read_document_rows(sample)
    ]
    assert_rows_equal(queries.sentence_piece_round_trip(spark, sample), expected)
