"""Exact percentiles for groups of any size.

Spark's built-in `percentile` holds all distinct values of a group in one task's memory. Here histograms narrow
a large group down to the value ranges (spans) that contain the requested ranks, and only those spans are sorted.
A span holds `count` of its group's `total` values, from `low` to `high`, with `below` values before it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.expressions import any_of
from kerbflow.operators.lookups import lookup_join
from kerbflow.sizing import task_rows
from kerbflow.storage.scratch import materialize, materialize_if_large

_BINS = 1024


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with a column for each entry in `percentiles`, which maps a name to a fraction p.

    A percentile is interpolated linearly at position p*(n-1) of the group's sorted non-null values.
    Keys must not be null and values must be finite. Groups without values are omitted. `df` is read
    twice, plus once for each factor of about 1000 by which a group exceeds a task's capacity.
    """
    value = F.col("_value")
    values_df = df.select(*keys, F.col(value_column).alias("_value")).filter(
        value.isNotNull()
    )
    positions = {
        name: fraction * (F.col("total") - 1) for name, fraction in percentiles.items()
    }
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    span_stats = [
        F.count("*").alias("count"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]

    def refine_spans(spans: DataFrame, bin_number: Column) -> DataFrame:
        in_range = lookup_join(values_df, spans, keys, "inner").filter(
            value.between(F.col("low"), F.col("high"))
        )
        bins = in_range.groupBy(*keys, "total", "below", bin_number.alias("bin")).agg(
            *span_stats
        )
        cumulative_count = F.sum("count").over(
            Window.partitionBy(*keys, "below").orderBy("bin")
        )
        ranked_bins = bins.withColumn(
            "below", F.col("below") + cumulative_count - F.col("count")
        )
        return ranked_bins.filter(any_of(map(_contains_rank, ranks))).drop("bin")

    groups = materialize_if_large(values_df.groupBy(*keys).agg(*span_stats), "spans")
    spans = groups.withColumns({"total": F.col("count"), "below": F.lit(0)})
    is_too_large = (F.col("count") > task_rows(df.sparkSession)) & (
        F.col("low") < F.col("high")
    )
    while not spans.filter(is_too_large).isEmpty():
        spans = materialize(
            refine_spans(spans, F.width_bucket(value, "low", "high", _BINS)), "spans"
        )

    rank_values = refine_spans(spans, value).groupBy(*keys)
    return rank_values.agg(
        *(_interpolate_at(position).alias(name) for name, position in positions.items())
    )


def _contains_rank(rank: Column) -> Column:
    return (F.col("below") <= rank) & (rank < F.col("below") + F.col("count"))


def _interpolate_at(position: Column) -> Column:
    """Build an aggregate that interpolates linearly at `position`. Each span must hold a single distinct value."""
    lower, upper = (
        F.max(F.when(_contains_rank(round_fn(position)), F.col("low")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
