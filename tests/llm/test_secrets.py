"""Tests for secret detection and redaction. All credentials in this file are fake."""

import random
import re

import pytest

from kerbflow.llm import queries
from kerbflow.llm.secrets import RULES, SecretRule, find_secrets, redact_secrets
from kerbflow.llm.trigrams import (
    MATCH_ALL,
    build_index,
    search_index,
    build_trigram_query,
)
from tests.llm.support import (
    assert_documents_equal,
    assert_rows_equal,
    documents,
    edge_case_rows,
    random_text,
    sha256,
    read_document_rows,
)
from tests.support import collect_rows

EXAMPLES = {
    "assign": "API_Key' :  \"made/up+value=",
    "access": "AKIA" + "MADEUP0" * 2,
    "hex": "0123456789abcdef",
    "github": "ghp_" + "madeup" * 6,
    "slack": "xoxb-" + "made-up" * 2,
    "stripe": "sk_live_" + "madeup" * 3,
    "google": "AIza" + "made-up" * 5,
    "jwt": "eyJmadeup00.eyJmadeup00.madeup00",
    "url_login": "://someone:madeup@",
    "private_key": "-----BEGIN RSA "
    + "PRIVATE KEY-----\nmadeup\n-----END RSA PRIVATE KEY-----",
}


def brute_force(text, rules=RULES):
    spans = [
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [dict(zip(["start", "rule", "end", "kind"], span)) for span in sorted(spans)]


def holds(query, text):
    term_matches = (
        term in text if isinstance(term, str) else holds(term, text)
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def test_spans_match_full_scan(spark):
    rng = random.Random(0)
    fragments = [
        *EXAMPLES.values(),
        "token=",
        "secret = ",
        "AKIA",
        "abcdef01",
        " ",
        " ",
        "\n",
        " 😀 ",
        '"',
        "PASSWD:",
    ]
    rows = edge_case_rows() + [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for doc_id in range(300)
    ]
    rows += [(None, EXAMPLES["access"]), (300, f"😀 {EXAMPLES['hex']} " * 20_000)]
    assert_rows_equal(
        find_secrets(documents(spark, rows)),
        [(doc_id, brute_force(text)) for doc_id, text in rows],
    )


def test_each_rule_matches_its_example_and_short_value_suppresses_overlapping_match(
    spark,
):
    rows = list(
        enumerate(
            [
                *(f"é😀 {text}" for text in EXAMPLES.values()),
                "token=password = long-enough-value",
            ]
        )
    )
    expected = [
        (i, [{"start": 3, "rule": i, "end": 3 + len(text), "kind": kind}])
        for i, (kind, text) in enumerate(EXAMPLES.items())
    ]
    assert_rows_equal(
        find_secrets(documents(spark, rows)), [*expected, (len(EXAMPLES), [])]
    )


@pytest.mark.parametrize(
    "pattern",
    ["abc", "(ab|ba)+c", "a?bc{2,}a", "(?i)[ab]c(a|bb)", r"ab.ca{3}\b", "(?:abc)*cab"],
)
def test_trigram_query_has_no_false_negatives(pattern):
    rng = random.Random(1)
    query = build_trigram_query(pattern)
    texts = ["".join(rng.choices("aabbccA ", k=14)) for _ in range(20_000)]
    assert all(holds(query, text.lower()) for text in texts if re.search(pattern, text))
    assert not all(holds(query, text.lower()) for text in texts)


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{16,}", "abc|d", "(abc)?x", r"\p{L}abc", "ab[c[d]]ef", "[^a]bc", "éèê"],
)
def test_pattern_without_required_trigram_falls_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_index_search_returns_only_documents_with_all_trigrams(spark):
    rows = [
        (0, "a Token"),
        (1, "tok oke"),
        (2, "tok oke ken"),
        (63, "token"),
        (64, "token"),
        (200, random_text(1, 9)),
    ]
    candidates_df = search_index(
        build_index(documents(spark, rows)), [build_trigram_query("token")]
    )
    assert sorted(collect_rows(candidates_df)) == [(0, [0b101 - 2**63]), (1, [1])]


def test_scans_only_candidates_from_prebuilt_index(spark):
    rules = [SecretRule("pin", r"pin \d+")]
    index = build_index(documents(spark, [(1, "pin 1234"), (2, "nothing")]))
    actual_df = find_secrets(
        documents(spark, [(1, "pin 1234"), (2, "pin 5678")]), rules, index
    )
    assert_rows_equal(actual_df, [(1, brute_force("pin 1234", rules)), (2, [])])


def test_redaction_masks_overlapping_spans_once(spark, as_if_large):
    hex_secret = EXAMPLES["hex"]
    rows = [
        (1, f'\ufeff😀 token = "{hex_secret}"\ufeff and {hex_secret}\ufeff.'),
        (None, hex_secret),
    ]
    redacted_rows = [
        (1, '\ufeff😀 [SECRET]"\ufeff and [SECRET]\ufeff.'),
        (None, "[SECRET]"),
    ]
    assert_documents_equal(
        redact_secrets(documents(spark, rows + edge_case_rows())),
        redacted_rows + edge_case_rows(),
    )
    assert_documents_equal(redact_secrets(documents(spark, [])), [])


def test_sample_documents_match_full_scan(spark, sample):
    def summarize_spans(spans):
        def format_spans(selected_spans):
            return ",".join(
                f"{span['kind']}:{span['start']}:{span['end']}"
                for span in selected_spans
            )

        counts = [
            sum(span["rule"] == rule_index for span in spans) for rule_index in range(3)
        ]
        return (
            *counts,
            sha256(format_spans(span for span in spans if span["rule"] < 3)),
            format_spans(spans),
        )

    expected = [
        (doc_id, *summarize_spans(brute_force(text)))
        for doc_id, text in read_document_rows(sample)
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.secret_scan(spark, sample), expected)
