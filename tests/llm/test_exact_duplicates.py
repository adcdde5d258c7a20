import random
from collections import defaultdict

from pyspark.sql import functions as F

from kerbflow.llm import queries
from kerbflow.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from tests.llm.support import (
    assert_documents_equal,
    assert_rows_equal,
    documents,
    edge_case_rows,
    sha256,
    words,
)
from tests.support import assert_matches_definition


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(words(text))].append((doc_id, text or ""))
    for content, members in groups.items():
        canonical_row = min(
            members, key=lambda row: (-len(row[1]), row[0] is None, row[0] or 0)
        )
        yield from (
            (
                row[0],
                canonical_row[0],
                len(members),
                row == canonical_row,
                sha256(content),
            )
            for row in members
        )


def similar_rows():
    """Return rows whose texts share blocks and prefixes. A third of them are duplicates of a single text."""
    rng = random.Random(0)
    texts = ["".join(rng.choices("aaaaé \n", k=rng.randrange(14))) for _ in range(200)]
    return list(enumerate(texts + ["aaé aaa aaé"] * 100))


def test_groups_match_brute_force_across_multiple_levels(spark, as_if_large):
    rows = similar_rows()
    assert_rows_equal(
        find_exact_duplicate_groups(documents(spark, rows), block_bytes=3),
        list(brute_force(rows)),
    )


def test_groups_match_brute_force_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0).cast("long"))
    rows = similar_rows()
    assert_rows_equal(
        find_exact_duplicate_groups(documents(spark, rows), block_bytes=5),
        list(brute_force(rows)),
    )


def test_handles_edge_case_rows_and_long_texts_with_different_suffixes(spark):
    rows = [
        *edge_case_rows(),
        (1, "x" * 29_999 + "y"),
        (2, "x" * 29_999),
        (3, "x " * 30_000),
    ]
    assert_rows_equal(
        find_exact_duplicate_groups(documents(spark, rows), block_bytes=10_000),
        list(brute_force(rows)),
    )


def test_dedup_keeps_one_row_by_longest_text_then_lowest_id(spark):
    rows = [(1, "ab"), (3, "a b"), (2, "ab\n"), (None, "ab "), (4, "Ab"), (4, "Ab")]
    assert_documents_equal(
        drop_exact_duplicates(documents(spark, rows)), [(2, "ab\n"), (4, "Ab")]
    )
    assert_documents_equal(drop_exact_duplicates(documents(spark, [])), [])


def test_exact_dedup_matches_reference_sql_on_sample_data(spark, sample):
    assert_matches_definition(spark, queries.exact_dedup, sample)
