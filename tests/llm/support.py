"""Helpers for building and comparing small test corpora. All texts are synthetic."""

import hashlib
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import collect_rows

WHITESPACE = " \t\n\v\f\r"
# Column names that operators use internally or that require quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "key",
        "words",
        "lines",
        "spans",
        "hash",
        "position",
        "kept",
        "n_words",
        "block",
        "candidates",
    ),
    *("dropped", "content", "length", "offset", "rejected_by", "node", "a.b c"),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of random words. Texts with different seeds share almost no words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioughklmnprstvé", k=rng.randint(4, 7)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, duplicate rows and ids, extreme ids, unusual characters and long texts."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\r\v\f\n"),
        (-4, "word"),
        (None, None),
        (None, random_text(-105, 60)),
        (None, random_text(-106, 60)),
        (-7, random_text(-107, 60)),
        (-7, random_text(-107, 60)),
        (-8, random_text(-108, 60)),
        (-8, random_text(-109, 60)),
        (
            2**63 - 1,
            "\ufeffİ ẞ \u212a 😀 a\0b \xa0 \u2003x \x85 \u2028 漢字 "
            + random_text(-110, 60),
        ),
        (-(2**63), "\n\n" + random_text(-111, 60) + "\r\n"),
        (-12, random_text(-112, 40_000)),
        (-13, "x" * 30_000),
        (-14, "la " * 3_000),
    ]


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text)` rows, adding `n_chars` and a column for each conflicting name."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in rows], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def assert_rows_equal(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order but counting duplicates."""
    actual_counts = Counter(map(repr, collect_rows(actual)))
    expected_counts = Counter(map(repr, expected))
    assert (
        [row[:200] for row in actual_counts - expected_counts]
        == []
        == [row[:200] for row in expected_counts - actual_counts]
    )


def assert_documents_equal(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that `actual` matches `documents(spark, expected)` in all columns."""
    assert actual.columns == ["doc_id", "text", "n_chars", *CONFLICTING_COLUMN_NAMES]
    assert_rows_equal(
        actual,
        [
            (
                doc_id,
                text,
                None if text is None else len(text),
                *CONFLICTING_COLUMN_NAMES,
            )
            for doc_id, text in expected
        ],
    )


def read_document_rows(data_dir: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
