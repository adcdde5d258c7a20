import random
from collections import defaultdict

from kerbflow.llm import queries
from kerbflow.llm.lines import deduplicate_lines, drop_repeated_lines
from tests.llm.support import (
    WHITESPACE,
    assert_documents_equal,
    assert_rows_equal,
    documents,
    lower,
    edge_case_rows,
    random_text,
)
from tests.support import assert_matches_definition

FOOTER = "Exactly twenty signs"


def brute_force(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[lower(line).strip(WHITESPACE)].add(doc_id)
    canonical_id_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_id_by_line.get(lower(line).strip(WHITESPACE), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_line_dedup_matches_brute_force_on_skewed_data(spark, as_if_large):
    rng = random.Random(0)
    lines = [FOOTER] * 40 + [
        f"\t{FOOTER.upper()} \r",
        FOOTER[1:],
        "",
        "É" * 20,
        "é" * 20,
    ]
    lines += [random_text(seed, 5) for seed in range(150)]
    ids = [*range(120), None, None, 3, 3]
    rows = edge_case_rows() + [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(9)))) for doc_id in ids
    ]
    assert_rows_equal(
        deduplicate_lines(documents(spark, rows)), list(brute_force(rows))
    )


def test_keeps_repeated_lines_in_highest_doc_id_and_drops_boilerplate_only_documents(
    spark,
):
    infrequent_line = "only two documents have this"
    rows = [
        (1, FOOTER),
        (2, f"a\n{FOOTER}\n{infrequent_line}\n{infrequent_line}"),
        (3, f"{FOOTER}\n{infrequent_line}\n{FOOTER}"),
        (3, infrequent_line),
    ]
    expected = [(2, f"a\n{infrequent_line}\n{infrequent_line}"), *rows[2:]]
    assert_documents_equal(
        drop_repeated_lines(documents(spark, rows + edge_case_rows())),
        expected + edge_case_rows(),
    )


def test_empty_input_returns_no_rows(spark):
    assert_documents_equal(drop_repeated_lines(documents(spark, [])), [])


def test_line_dedup_matches_reference_sql_on_sample_data(spark, sample):
    assert_matches_definition(spark, queries.line_dedup, sample)
