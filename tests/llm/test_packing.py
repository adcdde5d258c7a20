import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from kerbflow.llm import queries
from kerbflow.llm.packing import assemble_sequences, pack_chunks, plan_slots
from kerbflow.llm.tokens import tokenize_and_chunk
from tests.llm.support import (
    assert_rows_equal,
    documents,
    edge_case_rows,
    read_document_rows,
)
from tests.support import collect_rows


def brute_force_pieces(rows, tokenizer_path, size):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = sorted(range(len(ids), 0, -size))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, struct.pack(
                f"<{end - start}I", *ids[start:end]
            )


def best_fit_decreasing(lengths, size):
    """Pack chunks one at a time with best-fit decreasing and return the sorted sequence lengths."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in sequence_lengths if used + length <= size]
        if candidates:
            sequence_lengths.remove(max(candidates))
        sequence_lengths.append(max(candidates, default=0) + length)
    return sorted(sequence_lengths)


def assert_best_fit(packed_df, size):
    layout = sorted(collect_rows(packed_df.select("sequence_id", "offset", "length")))
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in layout:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert sorted(sequence_lengths.values()) == best_fit_decreasing(
        [length for *_, length in layout], size
    )


@pytest.mark.parametrize("file", [queries.BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, file):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "it",
        "'s",
        "'",
        "12",
    ]
    fragments += ["é", "я", "—", "漢", "😀", "!", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    rows = edge_case_rows() + list(
        enumerate(texts + [" the" * length for length in (14, 15, 16, 31, 32)])
    )
    path = queries.get_tokenizer_path(file)
    assert_rows_equal(
        tokenize_and_chunk(documents(spark, rows), path, size=16),
        list(brute_force_pieces(rows, path, 16)),
    )


@pytest.mark.parametrize("seed", range(30))
def test_plan_from_length_histogram_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    size = rng.randint(1, 60)
    lengths = rng.choices(
        rng.choices(range(1, size + 1), k=rng.randint(1, 30)), k=rng.randrange(300)
    )
    sequence_lengths = defaultdict(int)
    for slots in plan_slots(Counter(lengths), size):
        for i in range(slots.end_rank - slots.first_rank):
            sequence_lengths[
                slots.first_sequence + i // slots.per_sequence
            ] += slots.length
    assert sorted(sequence_lengths.values()) == best_fit_decreasing(lengths, size)


def test_plan_stays_small_for_a_trillion_chunks():
    rng = random.Random(0)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}, 1024
            )
        )
        < 10_000
    )


def test_packing_is_contiguous_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, 0, rng.choice([7, rng.randint(1, 20)]), "own", "own", -1)
        for doc_id in range(600)
    ]
    rows += [(None, 0, 7, "own", "own", -1)] * 3
    chunks_df = spark.createDataFrame(
        rows,
        "doc_id long, piece int, length long, rank string, row string, offset long",
    )
    packed_df = pack_chunks(chunks_df, 20)
    assert_best_fit(packed_df, 20)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), [row[:-1] for row in rows]
    )
    assert_rows_equal(
        pack_chunks(chunks_df.repartition(5), 20), collect_rows(packed_df)
    )
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_chunks(chunks_df, 10)


def test_sequences_contain_each_chunk_at_its_offset(spark):
    path = queries.get_tokenizer_path(queries.BYTE_BPE_FILE)
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, edge_case_rows()), path)
    )
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    chunks = collect_rows(packed_df.select("sequence_id", "offset", "ids"))
    assert all(
        sequences[sequence_id].startswith(ids, 4 * offset)
        for sequence_id, offset, ids in chunks
    )
    assert sum(map(len, sequences.values())) == sum(len(ids) for *_, ids in chunks)
    assert_rows_equal(
        assemble_sequences(pack_chunks(tokenize_and_chunk(documents(spark, []), path))),
        [],
    )


def test_sample_documents_match_brute_force(spark, sample):
    chunks = brute_force_pieces(
        read_document_rows(sample),
        queries.get_tokenizer_path(queries.BYTE_BPE_FILE),
        1024,
    )
    packed_df = queries.best_fit_packing(spark, sample)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks],
    )
    assert_best_fit(packed_df, 1024)
