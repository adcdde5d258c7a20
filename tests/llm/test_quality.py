import random
from collections import Counter

from pyspark.sql import functions as F

from kerbflow.llm import quality, queries
from kerbflow.llm.quality import (
    RULES,
    RejectionProfile,
    order_rules_by_efficiency,
    evaluate_documents,
    keep_good_documents,
    try_on_sample,
)
from tests.llm.support import (
    assert_documents_equal,
    assert_rows_equal,
    documents,
    edge_case_rows,
    random_text,
    words,
)
from tests.support import assert_matches_definition, collect_rows

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Synthetic low-quality texts. Each violates only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": random_text(1, 49),
    "repeated_phrases": " ".join([random_text(2, 30)] * 2),
    "repeated_lines": random_text(3, 200) + "\nmenu" * 4,
    "many_symbols": random_text(4, 60).replace(" ", "## ", 4),
    "odd_word_length": random_text(5, 400).replace(" ", "", 340),
    "few_letters": random_text(6, 40) + " " + " ".join(map(str, range(1000, 1020))),
    "shouting": random_text(7, 60).upper(),
}


def brute_force_signals(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force(spark):
    rng = random.Random(0)
    tokens = ["a", "b", "c#", "é|", " ", " ", "\n", "\t"]
    rows = edge_case_rows() + [
        (doc_id, "".join(rng.choices(tokens, k=rng.randrange(120))))
        for doc_id in range(200)
    ]
    evaluated_df = evaluate_documents(documents(spark, rows), report=SIGNALS)
    assert_rows_equal(
        evaluated_df.select("doc_id", *SIGNALS),
        [(doc_id, *brute_force_signals(text)) for doc_id, text in rows],
    )


def test_each_rule_rejects_its_example_and_accepts_valid_text(spark):
    rows = list(enumerate([*LOW_QUALITY_TEXTS.values(), random_text(8, 50)]))
    expected = [
        (doc_id, False, name) for doc_id, name in enumerate(LOW_QUALITY_TEXTS)
    ] + [(len(LOW_QUALITY_TEXTS), True, None)]
    assert_rows_equal(evaluate_documents(documents(spark, rows)), expected)


def test_filter_keeps_valid_rows_unchanged(spark):
    rows = edge_case_rows()
    expected = [(doc_id, text) for doc_id, text in rows if len(set(words(text))) >= 50]
    assert_documents_equal(keep_good_documents(documents(spark, rows)), expected)
    assert_documents_equal(keep_good_documents(documents(spark, [])), [])


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = {
        name: RULES[name]
        for name in ("repeated_phrases", "shouting", "many_symbols", "too_short")
    }
    signal_costs = {
        "words": 10,
        "n_words": 1,
        "n_symbols": 5,
        "n_capitals": 5,
        "word_chars": 5,
        "n_repeat_words": 500,
    }

    def make_profile(count, *rejected_by):
        return RejectionProfile(
            rejected_by,
            count,
            {signal: cost * count for signal, cost in signal_costs.items()},
        )

    # "shouting" rejects many documents, but ranks last because the cheaper "many_symbols" already rejects them all.
    profiles = [
        make_profile(30, "many_symbols", "shouting"),
        make_profile(5, "too_short"),
        make_profile(40, "repeated_phrases"),
    ]
    assert order_rules_by_efficiency(rules, profiles) == [
        "many_symbols",
        "too_short",
        "repeated_phrases",
        "shouting",
    ]
    assert (
        order_rules_by_efficiency(rules, profiles, free=["n_repeat_words"])[0]
        == "repeated_phrases"
    )


def test_profiling_limits_sample_size_and_measures_costs_and_rejections(spark):
    rows = [
        (doc_id, random_text(doc_id, 20 if doc_id % 4 else 300) + " a b c a b c")
        for doc_id in range(1000)
    ]
    profiles = try_on_sample(documents(spark, rows), RULES, sample_rows=200)
    sample_size = sum(profile.documents for profile in profiles)
    assert 150 < sample_size < 250
    [passed] = [profile for profile in profiles if not profile.rejected_by]
    assert 0.15 < passed.documents / sample_size < 0.35
    assert passed.nanoseconds["n_repeat_words"] > passed.nanoseconds["n_words"] > 0


def test_rejection_short_circuits_later_signals(spark, monkeypatch):
    monkeypatch.setitem(
        quality.SIGNALS,
        "trap",
        lambda text: F.assert_true(F.length(text) > 5).isNotNull(),
    )
    monkeypatch.setattr(quality, "try_on_sample", lambda *_: [])
    rules = {"too_short": RULES["too_short"], "trapped": lambda trap: trap}
    rows = [(1, "tiny"), (2, random_text(2, 60))]
    assert_documents_equal(keep_good_documents(documents(spark, rows), rules), rows[1:])


def test_sample_documents_match_sql_definition(spark, sample):
    assert_matches_definition(spark, queries.quality_rules, sample)


def test_filter_results_agree_with_quality_labels(spark, sample):
    evaluated_df = queries.quality_rules(spark, sample).filter(~F.col("base_failed"))
    labelled_rows = collect_rows(
        evaluated_df.join(
            spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
        ).select("kept", "quality")
    )
    assert (
        sum(kept == bool(label) for kept, label in labelled_rows)
        >= 0.99 * len(labelled_rows)
        > 100
    )
