"""Small general-purpose expression builders."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(F.isnotnull(name) for name in columns)


def all_null(*columns: str) -> Column:
    return all_of(F.isnull(name) for name in columns)


def is_finite(value: Column) -> Column:
    """Check whether the value is finite. False for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to the range from `low` to `high`. Null becomes `low`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def map_literal_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up `key` in `mapping`, returning null if it is missing."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[key]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row, regardless of downstream use.

    Catalyst inlines a projected expression into every filter that references it, which re-parses a payload
    for each predicate. It cannot inline a generator, and this one yields exactly one row.
    """
    return F.explode(F.array(expr))
