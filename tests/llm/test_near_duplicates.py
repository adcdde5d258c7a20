import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kerbflow.llm import near_duplicates, queries
from kerbflow.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from kerbflow.llm.sketches import Shingles, SimilarityConfig, estimate_similarities
from tests.llm.support import (
    assert_documents_equal,
    assert_rows_equal,
    documents,
    lower,
    edge_case_rows,
    random_text,
    words,
)
from tests.support import assert_matches_definition, brute_force_components


def shingle_set(text, width):
    tokens = words(lower(text))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force(rows, similarity):
    shingles = [shingle_set(text, similarity.shingle_words) for _, text in rows]
    edges = [(i, i) for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            edges.append((i, j))
    for component in brute_force_components(edges):
        canonical_row = min(
            (rows[i] for i in component), key=lambda row: (row[0] is None, row[0] or 0)
        )
        yield from (
            (rows[i][0], len(shingles[i]), canonical_row[0], rows[i] == canonical_row)
            for i in component
        )


def apply_random_edits(text, rng, num_edits):
    tokens = text.split()
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = str(rng.random())
    return " ".join(tokens)


def assert_equals_brute_force(spark, rows, similarity, **options):
    actual_df = find_near_duplicate_groups(
        documents(spark, rows), similarity, **options
    )
    assert_rows_equal(actual_df, list(brute_force(rows, similarity)))


@pytest.mark.parametrize("width", [2, 5])
def test_threshold_boundary_and_edge_cases_match_brute_force(spark, width):
    texts = [
        "Word",
        "two words",
        "TWO\nwords",
        "two words two",
        "É",
        "é",
        "same twice",
        "same twice",
    ]
    for seed, trim_size in enumerate([1, 2, 5, 20, 25, 26, 40, 100, 400] * 3):
        tokens = random_text(seed, 5 * trim_size + width - 1).split()
        texts += [
            " ".join(tokens),
            " ".join(tokens[trim_size:]),
            " ".join(tokens[: -trim_size - 1]),
        ]
    assert_equals_brute_force(
        spark, edge_case_rows() + list(enumerate(texts)), SimilarityConfig(width)
    )


def test_cluster_larger_than_block_size_stays_connected(spark, as_if_large):
    """Cover close copies, more heavily edited copies with one match each, and a long chain of cumulative edits."""
    rng = random.Random(0)
    original = random_text(0, 100)
    variants = [apply_random_edits(original, rng, 8) for _ in range(40)]
    chain = [original]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], rng, 4))
    texts = (
        [apply_random_edits(original, rng, 2) for _ in range(80)]
        + variants
        + [apply_random_edits(text, rng, 4) for text in variants]
        + chain
    )
    rng.shuffle(texts)
    assert_equals_brute_force(
        spark,
        list(enumerate(texts + [original] * 100)),
        SimilarityConfig(2),
        block_texts=16,
    )


def test_texts_sharing_only_boilerplate_skip_pairwise_comparison(spark, monkeypatch):
    candidate_counts = []
    covering_blocks = near_duplicates._covering_blocks

    def covering_blocks_spy(members_df, size):
        candidate_counts.append(members_df.select("node").distinct().count())
        return covering_blocks(members_df, size)

    monkeypatch.setattr(near_duplicates, "_covering_blocks", covering_blocks_spy)
    texts = [f"{random_text(0, 150)} {random_text(seed, 50)}" for seed in range(1, 200)]
    assert_equals_brute_force(
        spark,
        list(enumerate([*texts, f"{texts[0]} x", f"{texts[1]} x"])),
        SimilarityConfig(),
    )
    assert candidate_counts[0] <= 4


def test_union_sketch_estimates_jaccard_and_is_exact_for_small_sets():
    rng = random.Random(1)
    long_text = random_text(1, 3000)
    short_text = random_text(2, 60)
    texts = [
        long_text,
        apply_random_edits(long_text, rng, 100),
        apply_random_edits(long_text, rng, 600),
        long_text[:6000],
        short_text,
        apply_random_edits(short_text, rng, 5),
    ]
    shingles = [shingle_set(text, 2) for text in texts]
    exact_jaccard = np.array(
        [
            [len(left & right) / len(left | right) for right in shingles]
            for left in shingles
        ]
    )
    error = np.triu(
        estimate_similarities(Shingles(pa.array(texts), 2).hashed(), 128)
        - exact_jaccard,
        1,
    )
    assert np.abs(error).max() < 0.12
    assert error[4, 5] == pytest.approx(0, abs=1e-6)


def test_keeps_one_row_per_component(spark):
    text = random_text(1, 200)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (7, random_text(2, 50)),
        (8, ""),
        (9, None),
    ]
    assert_documents_equal(
        drop_near_duplicates(documents(spark, rows)), [rows[1], *rows[4:]]
    )
    assert_documents_equal(drop_near_duplicates(documents(spark, [])), [])


def test_rejects_threshold_too_low_for_sketches():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(percent=5)


def test_sample_documents_match_sql_definition(spark, sample):
    assert_matches_definition(spark, queries.near_dedup, sample)
