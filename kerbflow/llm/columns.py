"""Column expressions for text, arrays and spans. All run in roughly linear time."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it in a higher-order function."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def strip_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text: Column) -> Column:
    """Return SHA-256 truncated to 128 bits. The collision probability for a trillion texts is about 1e-15."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative operation.

    The stride doubles each round. This avoids appending to an accumulator, which would copy it per element.
    """

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            totals,
            lambda total, i: F.when(
                i >= stride, combine(totals[i - stride], total)
            ).otherwise(total),
        )

    return bind(
        values,
        lambda bound: F.aggregate(
            F.sequence(F.lit(0), _floor_log2(F.size(bound))), bound, scan_step
        ),
    )


def span(start: Column, end: Column) -> Column:
    """Build a zero-based, half-open range of characters or words."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    def sort_and_merge(bound: Column) -> Column:
        starts = F.sort_array(bound["start"])
        ends = F.sort_array(bound["end"])
        return bind(
            span(starts, ends), lambda ordered: merge(ordered["start"], ordered["end"])
        )

    return bind(spans, sort_and_merge)


def gaps_between(merged: Column, length: Column) -> Column:
    """Return the gaps before, between and after merged spans. The first and last may be empty."""
    return F.zip_with(
        F.concat(F.array(F.lit(0)), merged["end"]),
        F.concat(merged["start"], F.array(length)),
        span,
    )


def _floor_log2(count: Column) -> Column:
    return F.log2(F.greatest(count, F.lit(1))).cast("int")
