import random
from collections import Counter

import numpy as np
import pytest

from kerbflow.llm import queries
from kerbflow.llm.batches import lengths_to_bounds
from kerbflow.llm.fm_index import FMIndex
from kerbflow.llm.substrings import deduplicate_passages
from tests.llm.support import (
    assert_rows_equal,
    documents,
    edge_case_rows,
    random_text,
    words,
)
from tests.support import assert_matches_definition, collect_rows


def brute_force(rows, window):
    doc_tokens = [words(text) for _, text in rows]
    doc_ngrams = [
        [" ".join(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in doc_tokens
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), tokens, ngrams in zip(rows, doc_tokens, doc_ngrams):
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        ), len(removed_positions)


def assert_equals_brute_force(spark, rows, window, **options):
    deduplicated_rows = collect_rows(
        deduplicate_passages(documents(spark, rows), window, **options)
    )
    actual = [
        (doc_id, " ".join(words(text)), n_removed)
        for doc_id, text, _, n_removed in deduplicated_rows
    ]
    assert Counter(actual) == Counter(brute_force(rows, window))


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_match_brute_force(seed):
    rng = random.Random(seed)
    indexed_texts = ["".join(rng.choices("001", k=rng.randrange(40))) for _ in range(6)]
    query_texts = ["".join(rng.choices("0012", k=rng.randrange(40))) for _ in range(6)]
    query_texts[0], max_length, min_counts = (
        indexed_texts[0],
        rng.randint(1, 9),
        [rng.randint(1, 3) for _ in query_texts],
    )

    def flatten(texts):
        return np.array([int(digit) for digit in "".join(texts)]), lengths_to_bounds(
            list(map(len, texts))
        )

    def get_longest_match_length(suffix, min_count):
        def meets_min_count(prefix):
            return (
                sum(
                    text.startswith(prefix, i)
                    for text in indexed_texts
                    for i in range(len(text))
                )
                >= min_count
            )

        return sum(
            meets_min_count(suffix[:length])
            for length in range(1, min(max_length, len(suffix)) + 1)
        )

    actual = FMIndex(*flatten(indexed_texts), 3, max_length).matching_statistics(
        *flatten(query_texts), np.array(min_counts)
    )
    expected = [
        get_longest_match_length(text[i:], min_count)
        for text, min_count in zip(query_texts, min_counts)
        for i in range(len(text))
    ]
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    ("window", "vocabulary", "crowd"), [(1, 4000, 64), (6, 4, 400), (13, 2, 5)]
)
def test_random_texts_match_brute_force(spark, window, vocabulary, crowd):
    rng = random.Random(window)
    texts = [
        " ".join(str(rng.randrange(vocabulary)) for _ in range(rng.randrange(120)))
        for _ in range(80)
    ]
    assert_equals_brute_force(spark, list(enumerate(texts)), window, crowd=crowd)


def test_edge_cases_edited_copies_and_frequent_passage_match_brute_force(
    spark, as_if_large
):
    passage = random_text(1, 60).split()
    original = random_text(2, 900)
    texts_with_passage = [
        f"{random_text(100 + n, 40)} {' '.join(passage[n % 30 :])} {random_text(300 + n, 5)}"
        for n in range(150)
    ]
    edited_copies = [original.replace(word, "edit") for word in original.split()[::150]]
    assert_equals_brute_force(
        spark,
        edge_case_rows() + list(enumerate(texts_with_passage + edited_copies)),
        35,
    )


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, " one\ttwo a b\nc three\n\nfour a b"),
        (2, "a  b c"),
        (3, "A b c"),
        (4, None),
    ]
    assert_rows_equal(
        deduplicate_passages(documents(spark, rows), window=3),
        [
            (1, " one\ttwo three\n\nfour a b", [{"start": 2, "end": 5}], 3),
            (2, "", [{"start": 0, "end": 3}], 3),
            (3, "A b c", [], 0),
            (4, "", [], 0),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(deduplicate_passages(documents(spark, [])), [])


def test_sample_documents_match_sql_definition(spark, sample):
    assert_matches_definition(spark, queries.substring_dedup, sample)
