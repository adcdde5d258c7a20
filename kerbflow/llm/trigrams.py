"""Build a trigram index of documents and translate regular expressions into Boolean trigram queries.

Every text that matches a regex also satisfies its query, so the index can prune documents without scanning them
(Cox, "Regular Expression Matching with a Trigram Index", 2012). The index and queries are case-insensitive.
"""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.columns import bind
from kerbflow.llm.corpus import select_texts_by_id

# A subexpression that can match more distinct strings than this is treated as a wildcard.
_MAX_EXACT_STRINGS = 16
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of `terms` if `needs_all` is true, otherwise an OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def evaluate(self, get_bitmap: Callable[[str], Column]) -> Column:
        """Evaluate the query with bitwise AND/OR over the bitmaps that `get_bitmap` returns for each trigram."""
        bitmaps = [
            get_bitmap(term) if isinstance(term, str) else term.evaluate(get_bitmap)
            for term in self.terms
        ]
        return reduce(
            lambda acc, bitmap: (
                acc.bitwiseAND(bitmap) if self.needs_all else acc.bitwiseOR(bitmap)
            ),
            bitmaps,
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the trigram query that any text matching `pattern` must satisfy.

    Returns `MATCH_ALL` if no trigram is required, or if the pattern uses Java-only syntax.
    """
    try:
        return _analyse_sequence(regex_parser.parse(pattern))[1]
    except re.error:
        return MATCH_ALL


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build an inverted index with a document `bitmap` per `trigram` and `block` of 64 ids, limited to `trigrams` if given.

    Bitmaps are partially aggregated before the shuffle, and grouping by block avoids skew from common trigrams.
    Rows with the same id share a bit, and null ids use the bit of id 0, which can only add false positives.
    """
    text = F.lower("text")
    if trigrams is None:
        doc_trigrams = F.array_distinct(
            F.regexp_extract_all(text, F.lit(r"(?=([\x20-\x7E]{3}))"), 1)
        )
    else:
        doc_trigrams = bind(
            text,
            lambda lowered: F.filter(
                F.lit(sorted(trigrams)), lambda trigram: lowered.contains(trigram)
            ),
        )
    doc_id = F.col("doc_id")
    postings = select_texts_by_id(docs).select(
        doc_id, F.explode(doc_trigrams).alias("trigram")
    )
    return postings.groupBy("trigram", doc_block_id(doc_id).alias("block")).agg(
        F.bit_or(doc_bit_mask(doc_id)).alias("bitmap")
    )


def search_index(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return `block` and `candidates` (one bitmap per query) for each block with at least one candidate."""

    def get_bitmap(trigram: str) -> Column:
        return F.bit_or(
            F.when(F.col("trigram") == trigram, F.col("bitmap")).otherwise(0)
        )

    query_postings = index.filter(
        F.col("trigram").isin(sorted(set().union(*map(TrigramQuery.trigrams, queries))))
    )
    blocks = query_postings.groupBy("block").agg(
        F.array(*(query.evaluate(get_bitmap) for query in queries)).alias("candidates")
    )
    return blocks.filter(F.exists("candidates", lambda bitmap: bitmap != 0))


def doc_block_id(doc_id: Column) -> Column:
    return F.shiftright(F.coalesce(doc_id, F.lit(0)), 6)


def doc_bit_mask(doc_id: Column) -> Column:
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.coalesce(doc_id, F.lit(0)).bitwiseAND(63).cast("int"),
    )


def _all_of(terms: Iterable) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in alternatives else TrigramQuery(False, alternatives)


def _analyse_exact_strings(
    exact_strings: set[str],
) -> tuple[set[str] | None, TrigramQuery]:
    if len(exact_strings) > _MAX_EXACT_STRINGS:
        return None, MATCH_ALL
    return exact_strings, _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in exact_strings
    )


def _analyse_sequence(items: Iterable[tuple]) -> tuple[set[str] | None, TrigramQuery]:
    """Return the exact strings a sequence of items can match (None if unknown or too many) and its trigram query."""
    required, prefixes = [], {""}
    for item in _unroll_repeats(items):
        exact_strings, query = _analyse_item(*item)
        if exact_strings and len(prefixes) * len(exact_strings) <= _MAX_EXACT_STRINGS:
            prefixes = {
                prefix + suffix for prefix in prefixes for suffix in exact_strings
            }
        else:
            required += [_analyse_exact_strings(prefixes)[1], query]
            prefixes = exact_strings or {""}
    return (
        (None, _all_of([*required, _analyse_exact_strings(prefixes)[1]]))
        if required
        else _analyse_exact_strings(prefixes)
    )


def _unroll_repeats(items: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the items, expanding each mandatory repeat into its required prefix, a wildcard and its required suffix."""
    for opcode, argument in items:
        if opcode in _REPEAT_OPCODES and argument[0]:
            required_items = list(_unroll_repeats(argument[-1])) * min(argument[0], 3)
            yield from [*required_items, (syntax.ANY, None), *required_items]
        else:
            yield opcode, argument


def _analyse_item(opcode, argument) -> tuple[set[str] | None, TrigramQuery]:
    match opcode:
        case syntax.LITERAL:
            return _analyse_char_class([(opcode, argument)])
        case syntax.IN:
            return _analyse_char_class(argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _analyse_exact_strings({""})
        case syntax.SUBPATTERN:
            return _analyse_sequence(argument[-1])
        case syntax.BRANCH:
            branch_strings, queries = zip(*map(_analyse_sequence, argument[-1]))
            return (
                _analyse_exact_strings(set().union(*branch_strings))[0]
                if all(branch_strings)
                else None
            ), _any_of(queries)
        case _ if (
            opcode in _REPEAT_OPCODES
            and argument[1] == 1
            and (optional := _analyse_sequence(argument[-1])[0])
        ):
            return _analyse_exact_strings(optional | {""})
    return None, MATCH_ALL


def _analyse_char_class(
    members: Sequence[tuple],
) -> tuple[set[str] | None, TrigramQuery]:
    literals = {chr(code) for opcode, code in members if opcode is syntax.LITERAL}
    if len(members) > 1 and literals & {"[", "&"}:
        raise re.error("Java may read this as a nested or intersected class")
    if len(literals) < len(members) or not all(
        " " <= character <= "~" for character in literals
    ):
        return None, MATCH_ALL
    return _analyse_exact_strings({character.lower() for character in literals})
