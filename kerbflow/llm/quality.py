"""Quality rules, applied as a cascade that short-circuits at the first rule to reject a document.

Rules are predicates over text statistics called *signals*. Every signal is timed and every rule evaluated on a
sample. The rules are then ordered greedily by the number of remaining documents they reject per unit of time
spent on signals that no earlier rule needed. The order affects the compute cost and which rule is reported,
but never which documents are kept. The documents are not shuffled.
"""

import inspect
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.expressions import evaluate_once
from kerbflow.llm.columns import bind, split_lines, strip_whitespace, words_of
from kerbflow.llm.corpus import nest_rows, row_id, row_text

# A signal or a rule. Its parameter names declare the signals it depends on; `text` is always available.
Formula = Callable[..., Column]

SAMPLE_ROWS = 1_000


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once in the text."""

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                F.get(sorted_windows, i - 1)["words"],
                F.get(sorted_windows, i + 1)["words"],
            )

        positions = F.transform(
            F.filter(sorted_windows, is_duplicate)["at"],
            lambda pos: F.array(pos, pos + 1, pos + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def count_repeated_words(trigrams: Column) -> Column:
        windows = F.transform(
            trigrams,
            lambda trigram, pos: F.struct(trigram.alias("words"), pos.alias("at")),
        )
        has_duplicates = F.size(F.array_distinct(trigrams)) < F.size(trigrams)
        return F.when(
            has_duplicates, bind(F.sort_array(windows), count_covered_words)
        ).otherwise(0)

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return bind(
        F.transform(
            start_words,
            lambda word, pos: F.concat_ws(" ", word, words[pos + 1], words[pos + 2]),
        ),
        count_repeated_words,
    )


SIGNALS: Mapping[str, Formula] = {
    "words": words_of,
    "lines": lambda text: F.filter(
        split_lines(text), lambda line: strip_whitespace(line) != ""
    ),
    "n_words": lambda words: F.size(words).cast("long"),
    "n_lines": lambda lines: F.size(lines).cast("long"),
    "word_chars": lambda words: F.length(F.array_join(words, "")).cast("long"),
    "n_symbols": lambda text: F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
    "n_capitals": lambda text: F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
    "n_letter_words": lambda text: F.regexp_count(text, F.lit(r"\p{L}\S*")).cast(
        "long"
    ),
    "n_dup_lines": lambda lines, n_lines: n_lines - F.size(F.array_distinct(lines)),
    "n_repeat_words": lambda words: _count_repeated_trigram_words(words).cast("long"),
}

# Rejection predicates, based on the heuristics of Rae et al., "Scaling Language Models", 2021.
RULES: Mapping[str, Formula] = {
    "too_short": lambda n_words: n_words < 50,
    "repeated_phrases": lambda n_repeat_words, n_words: 100 * n_repeat_words
    > 50 * n_words,
    "repeated_lines": lambda n_dup_lines, n_lines: 100 * n_dup_lines > 50 * n_lines,
    "many_symbols": lambda n_symbols, n_words: 100 * n_symbols > 10 * n_words,
    "odd_word_length": lambda word_chars, n_words: ~word_chars.between(
        3 * n_words, 10 * n_words
    ),
    "few_letters": lambda n_letter_words, n_words: 100 * n_letter_words < 80 * n_words,
    "shouting": lambda n_capitals, word_chars: 100 * n_capitals > 50 * word_chars,
}


@dataclass(frozen=True)
class RejectionProfile:
    """Document count and per-signal timings for the sampled documents rejected by the same set of rules."""

    rejected_by: Collection[str]
    documents: int
    nanoseconds: Mapping[str, int]


def evaluate_documents(
    docs: DataFrame,
    rules: Mapping[str, Formula] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return `doc_id`, the signals in `report`, `kept` and `rejected_by` (the first rejecting rule) for each row.

    Reported signals are computed for all documents, so they add no cost to the cascade. A null or empty text
    has no words and is rejected as too short. A rule that evaluates to null does not reject.
    """
    evaluated = _run_cascade(docs, rules, report, sample_rows)
    return evaluated.select(
        row_id(), *report, F.isnull("rejected_by").alias("kept"), "rejected_by"
    )


def keep_good_documents(
    docs: DataFrame,
    rules: Mapping[str, Formula] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass every rule, unchanged. Duplicate rows are either all kept or all dropped."""
    return (
        _run_cascade(docs, rules, (), sample_rows)
        .filter(F.isnull("rejected_by"))
        .select("row.*")
    )


def try_on_sample(
    docs: DataFrame, rules: Mapping[str, Formula], sample_rows: int = SAMPLE_ROWS
) -> list[RejectionProfile]:
    """Profile all rules on about `sample_rows` random documents, timing each signal on the executors."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = nest_rows(docs).select(row_text().alias("text")).sample(fraction, seed=0)
    signals = _resolve_signal_dependencies(
        name for rule in rules.values() for name in _get_formula_inputs(rule)
    )
    for name in signals:
        timed = F.struct(
            _nano_time().alias("start"),
            apply_formula(SIGNALS[name]).alias("value"),
            _nano_time().alias("end"),
        )
        sample = sample.withColumn("timed", timed).withColumns(
            {
                name: F.col("timed.value"),
                f"{name}_time": F.col("timed.end") - F.col("timed.start"),
            }
        )
    failed_rules = F.array_compact(
        F.array(*(F.when(apply_formula(rule), name) for name, rule in rules.items()))
    )
    profiles = sample.groupBy(failed_rules).agg(
        F.count("*"), *(F.sum(f"{name}_time") for name in signals)
    )
    return [
        RejectionProfile(names, count, dict(zip(signals, times)))
        for names, count, *times in profiles.collect()
    ]


def order_rules_by_efficiency(
    rules: Mapping[str, Formula],
    profiles: Sequence[RejectionProfile],
    free: Sequence[str] = (),
) -> list[str]:
    """Order rule names by descending rejections per unit cost, cheapest first on ties. `free` signals have no cost."""
    order = []
    computed_signals = set(_resolve_signal_dependencies(free))

    def score_rule(name: str) -> tuple[float, int]:
        missing_signals = (
            set(_resolve_signal_dependencies(_get_formula_inputs(rules[name])))
            - computed_signals
        )
        cost = 1 + sum(
            profile.nanoseconds[signal]
            for profile in profiles
            for signal in missing_signals
        )
        return (
            sum(
                profile.documents for profile in profiles if name in profile.rejected_by
            )
            / cost,
            -cost,
        )

    while remaining_rules := [name for name in rules if name not in order]:
        best_rule = max(remaining_rules, key=score_rule)
        order.append(best_rule)
        computed_signals.update(
            _resolve_signal_dependencies(_get_formula_inputs(rules[best_rule]))
        )
        profiles = [
            profile for profile in profiles if best_rule not in profile.rejected_by
        ]
    return order


def apply_formula(formula: Formula) -> Column:
    """Call the formula with the columns that match its parameter names."""
    return formula(*map(F.col, _get_formula_inputs(formula)))


def _run_cascade(
    docs: DataFrame,
    rules: Mapping[str, Formula],
    report: Sequence[str],
    sample_rows: int,
) -> DataFrame:
    df = nest_rows(docs).withColumns(
        {"text": row_text(), "rejected_by": F.lit(None).cast("string")}
    )
    for signal in _resolve_signal_dependencies(report):
        df = df.withColumn(signal, apply_formula(SIGNALS[signal]))
    for name in order_rules_by_efficiency(
        rules, try_on_sample(docs, rules, sample_rows), report
    ):
        for signal in _resolve_signal_dependencies(_get_formula_inputs(rules[name])):
            if signal not in df.columns:
                df = df.withColumn(
                    signal,
                    F.when(F.isnull("rejected_by"), apply_formula(SIGNALS[signal])),
                )
        df = df.withColumn(
            "rejected_by",
            F.coalesce("rejected_by", F.when(apply_formula(rules[name]), name)),
        )
    return df.select(
        "row", evaluate_once(F.struct(*report, "rejected_by")).alias("found")
    ).select("row", "found.*")


def _get_formula_inputs(formula: Formula) -> list[str]:
    return list(inspect.signature(formula).parameters)


def _resolve_signal_dependencies(names: Iterable[str]) -> list[str]:
    """Return the named signals and their transitive dependencies in topological order."""
    chains = (
        [*_resolve_signal_dependencies(_get_formula_inputs(SIGNALS[name])), name]
        for name in names
        if name != "text"
    )
    return list(dict.fromkeys(signal for chain in chains for signal in chain))


def _nano_time() -> Column:
    return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
