"""Credential detection and redaction.

Each rule's pattern is compiled into a trigram query. Intersecting the posting lists of a trigram index gives the
rule's candidate documents, and the pattern runs only on those. A rule without required trigrams, such as
a run of hexadecimal digits, runs on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.columns import bind, gaps_between, merge_spans, prefix_scan
from kerbflow.llm.corpus import nest_rows, row_id, row_text, unnest_with_text
from kerbflow.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    doc_bit_mask,
    doc_block_id,
    build_index,
    search_index,
    build_trigram_query,
)
from kerbflow.sizing import fits_broadcast
from kerbflow.storage.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regular expression that must not match the empty string.

    Non-overlapping matches are found left to right. Matches whose capture `group` is shorter than `min_length`
    characters are then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Generic patterns: an assignment to a credential-like name, a cloud access key id, a long hex string.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Secrets in the published formats of common services and standards.
FORMAT_RULES = (
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{20,}"),
    SecretRule("slack", r"\bxox[a-z]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s:/@]+@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]+-----)?",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES

_UTF32_BOM = "\ufeff".encode("utf-32-be")


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id` and `spans` for each row. A span has `start`, `end`, `kind` and `rule` (its index in `rules`).

    Spans are zero-based, end-exclusive code point ranges, sorted by start and then rule. Spans from different
    rules may overlap. A null or empty text has no spans. Pass a stored `build_index(docs)` as `index` to try new
    rules without reindexing; otherwise only the trigrams required by the rules are indexed.
    """
    return _with_spans(docs, rules, index).select(row_id(), "spans")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Return all rows, replacing each merged secret span with a single `mask`."""

    def mask_spans(utf32_text: Column) -> Column:
        # UTF-32 uses four bytes per code point, so a gap can be sliced by offset without scanning the text.
        def extract_gap(gap: Column) -> Column:
            gap_bytes = utf32_text.substr(
                4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), gap_bytes), "UTF-32")

        gaps = bind(
            merge_spans(F.col("spans")),
            lambda merged: gaps_between(merged, F.length(row_text())),
        )
        return F.array_join(F.transform(gaps, extract_gap), mask)

    redacted = F.when(
        F.size("spans") > 0, bind(F.encode(row_text(), "UTF-32"), mask_spans)
    ).otherwise(row_text())
    return unnest_with_text(_with_spans(docs, rules, None), redacted)


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    df = (
        _with_candidates(docs, list(queries.values()), index)
        if queries
        else nest_rows(docs)
    )

    def is_candidate(rule: SecretRule) -> Column:
        if rule not in queries:
            return F.lit(True)
        return (
            F.col("candidates")[list(queries).index(rule)].bitwiseAND(
                doc_bit_mask(row_id())
            )
            != 0
        )

    rule_spans = [
        F.when(is_candidate(rule), _match_rule_spans(row_text(), rule, rule_index))
        for rule_index, rule in enumerate(rules)
    ]
    return df.select(
        "row",
        F.sort_array(F.flatten(F.array_compact(F.array(*rule_spans)))).alias("spans"),
    )


def _with_candidates(
    docs: DataFrame, queries: Sequence[TrigramQuery], index: DataFrame | None
) -> DataFrame:
    """Join each document to its block's candidate bitmaps.

    At a few bits per document, the bitmaps are often small enough to broadcast; otherwise use a shuffle hash join.
    """
    if index is None:
        index = build_index(docs, set().union(*map(TrigramQuery.trigrams, queries)))
    blocks = materialize(search_index(index, queries), "candidates")
    join_strategy = "broadcast" if fits_broadcast(blocks) else "shuffle_hash"
    return (
        nest_rows(docs)
        .withColumn("block", doc_block_id(row_id()))
        .join(blocks.hint(join_strategy), "block", "left")
    )


def _match_rule_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the rule's spans, or null if nothing matches. End offsets are prefix sums of gap and match lengths."""

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(match),
            "rule": F.lit(rule_index),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        end_offsets = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )
        spans = F.zip_with(matches, end_offsets, build_span)
        if rule.min_length:
            groups = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
            spans = F.zip_with(
                spans,
                groups,
                lambda span, group: F.when(F.length(group) >= rule.min_length, span),
            )
        return F.when(F.size(matches) > 0, F.array_compact(spans))

    return bind(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches)
