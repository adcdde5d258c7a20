"""As-of join: match each row to the latest observation for its key."""

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from kerbflow.functions.clock import shifted, time_bucket, is_within_gap
from kerbflow.functions.expressions import all_not_null
from kerbflow.operators.lookups import hot_keys, lookup_join
from kerbflow.sizing import block_width, doubled_partition_count, fits_broadcast

# Time blocks are sized so that an observation is replicated to at most this many later blocks.
_BLOCKS_PER_AGE = 4
# A block of unaggregated rows adds to its task's average load, so it is limited to this fraction of a task.
_HOT_KEY_FRACTION = 0.1


def asof_join(
    df: DataFrame,
    observations: DataFrame,
    value: Column,
    max_age: timedelta,
    on_tie: Callable[[str], Column] = F.min,
    key: str = "device_id",
) -> DataFrame:
    """Add `observed` and `observed_at`: `value` and time of the key's latest observation at or before each row.

    Both are null if that observation is older than `max_age` or the row has a null key or timestamp.
    `on_tie` aggregates observations with the same timestamp. Every row is kept, including duplicates.

    The two sides are unioned into one timeline instead of being joined pairwise, so the cost is a sort however
    dense a key is. By default the full rows pass through that timeline, which takes one shuffle. A lookup join
    is used instead if the matches can be broadcast, and for hot keys, whose duplicates must be aggregated
    before they reach a single task.
    """
    join_keys = [key, "timestamp"]
    valid_observations = observations.select(
        *join_keys, value.alias("observed")
    ).filter(all_not_null(*join_keys))
    timeline = df.withColumn("_asked", F.lit(True)).unionByName(
        valid_observations, allowMissingColumns=True
    )

    def find_matches(subset: DataFrame) -> DataFrame:
        aggregated = group_by_key_and_timestamp(subset, key=key).agg(
            F.max("_asked").alias("_asked"), on_tie("observed").alias("observed")
        )
        matched = forward_fill(aggregated, max_age, key).filter(
            F.col("_asked") & F.isnotnull("observed_at")
        )
        return matched.select(*join_keys, "observed_at", "observed")

    if fits_broadcast(matches := find_matches(timeline)):
        return lookup_join(df, matches, join_keys)

    is_hot_key = F.isnotnull(key) & F.col(key).isin(
        _find_hot_keys(timeline, max_age, key)
    )
    filled = (
        forward_fill(timeline.filter(~is_hot_key), max_age, key, on_tie)
        .filter("_asked")
        .drop("_asked")
    )
    return filled.unionByName(
        lookup_join(
            df.filter(is_hot_key), find_matches(timeline.filter(is_hot_key)), join_keys
        )
    )


def _find_hot_keys(timeline: DataFrame, max_age: timedelta, key: str) -> list:
    """Return the keys with too many rows in any time block, at most one per shuffle partition."""
    bucketed = timeline.withColumn(
        "_block", time_bucket("timestamp", _width(timeline, max_age))
    )
    hot_blocks = hot_keys(
        bucketed.filter(all_not_null(key, "timestamp")),
        [key, "_block"],
        _HOT_KEY_FRACTION,
    )
    return [row[key] for row in hot_blocks.collect()]


def _width(timeline: DataFrame, max_age: timedelta) -> timedelta:
    return max(block_width(timeline.sparkSession), max_age / _BLOCKS_PER_AGE)


def group_by_key_and_timestamp(
    *tables: DataFrame, key: str = "device_id"
) -> GroupedData:
    """Union the tables and group by key and timestamp, dropping rows where either is null.

    Aggregating the groups replaces a full outer join, but duplicates are combined before the shuffle and
    can't fan out. Columns missing from a table are null in its rows.
    """
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    return unioned.filter(all_not_null(key, "timestamp")).groupBy(key, "timestamp")


def forward_fill(
    timeline: DataFrame,
    max_age: timedelta,
    key: str = "device_id",
    on_tie: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Fill a null `observed` with the key's latest value, if no older than `max_age`, and add its `observed_at`.

    Rows must be unique by key and timestamp, unless `on_tie` is given to aggregate tied observations. In that case
    rows without an observation may also have a null key or timestamp. The timeline is partitioned into time
    blocks, and each observation is replicated to the later blocks within `max_age`.
    """
    width = _width(timeline, max_age)
    own_block = time_bucket("timestamp", width)
    last_block = F.when(F.isnull("observed"), own_block).otherwise(
        time_bucket(shifted("timestamp", max_age), width)
    )
    bucketed = timeline.withColumn(
        "_block", F.explode_outer(F.sequence(own_block, last_block))
    )
    if on_tie:
        bucketed = _resolve_ties(bucketed, key, on_tie)

    running_window = (
        Window.partitionBy(key, "_block")
        .orderBy("timestamp")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    observation = F.when(
        F.isnotnull("observed"),
        F.struct(F.col("timestamp").alias("observed_at"), "observed"),
    )
    return (
        bucketed.withColumn(
            "_latest", F.last(observation, ignorenulls=True).over(running_window)
        )
        .filter(F.isnull("observed") | (F.col("_block") == own_block))
        .withColumn(
            "_latest",
            F.when(
                is_within_gap("_latest.observed_at", "timestamp", max_age),
                F.col("_latest"),
            ),
        )
        .select(*timeline.drop("observed").columns, "_latest.*")
    )


def _resolve_ties(
    bucketed: DataFrame, key: str, on_tie: Callable[[str], Column]
) -> DataFrame:
    """Repartition by key and block, then aggregate `observed` across rows with the same timestamp."""
    # Rows with a null key or timestamp can go in any block, so use their input partition id to avoid skew.
    block = F.when(all_not_null(key, "timestamp"), F.col("_block")).otherwise(
        F.spark_partition_id()
    )
    # Full rows and observations are sorted together, so double the partition count to halve the rows per task.
    repartitioned = bucketed.withColumn("_block", block).repartition(
        doubled_partition_count(bucketed), key, "_block"
    )
    return repartitioned.withColumn(
        "observed",
        on_tie("observed").over(Window.partitionBy(key, "_block", "timestamp")),
    )
