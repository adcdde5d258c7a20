"""Per-key time series operators that stay parallel for hot keys.

A window partitioned by device alone would sort all rows of a shared device ID in one task. These
operators partition each key's rows into time blocks, process each block independently, and then combine
the blocks using at most two rows from each. Results do not depend on the block width.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbflow.functions.clock import time_bucket
from kerbflow.functions.expressions import all_not_null
from kerbflow.operators.lookups import hot_keys, lookup_join, with_hot_key_flag
from kerbflow.sizing import block_width, doubled_partition_count, cold_key_block_width
from kerbflow.storage.scratch import materialize

# When this column is present, successive operators reuse its block assignment.
SHARED_BLOCK_COLUMN = "_shared_block"


def repartition_by_time_block(
    df: DataFrame, keys: Sequence[str], at_least: timedelta
) -> DataFrame:
    """Add `SHARED_BLOCK_COLUMN` and repartition by key and block, so `with_neighbours` and then `runs` reuse the shuffle.

    `at_least` is the minimum block width. If it exceeds the default and produces a hot block, `df` is returned unchanged.
    """
    default_width = block_width(df.sparkSession)
    block = time_bucket("timestamp", max(at_least, default_width))
    if (
        at_least > default_width
        and not hot_keys(
            df.withColumn(SHARED_BLOCK_COLUMN, block), [*keys, SHARED_BLOCK_COLUMN]
        ).isEmpty()
    ):
        return df
    # Each task holds the sort buffers of both operators at once, so halve the rows per partition.
    return df.repartition(doubled_partition_count(df), *keys, block).withColumn(
        SHARED_BLOCK_COLUMN, block
    )


def with_time_block(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `_block`, which increases with time within each key. On a large cluster only hot keys get narrow blocks."""
    if SHARED_BLOCK_COLUMN in df.columns:
        return df.withColumn("_block", F.col(SHARED_BLOCK_COLUMN))
    hot_width = block_width(df.sparkSession)
    cold_width = cold_key_block_width(df.sparkSession)
    if hot_width == cold_width:
        return df.withColumn("_block", time_bucket("timestamp", cold_width))
    block = F.when(F.col("_is_hot"), time_bucket("timestamp", hot_width)).otherwise(
        time_bucket("timestamp", cold_width)
    )
    return with_hot_key_flag(df, keys).withColumn("_block", block).drop("_is_hot")


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add `previous` and `next`: the per-key lag and lead of `timestamp` and `columns`, regardless of the time gap.

    Rows must be unique by keys, timestamp and tiebreak. If `keys` includes `SHARED_BLOCK_COLUMN`, blocks are independent.
    """
    point = F.struct("timestamp", *columns)
    sort_keys = ("timestamp", *tiebreak)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*sort_keys)
    neighbours = {
        "previous": F.lag(point).over(block_window),
        "next": F.lead(point).over(block_window),
    }
    linked = with_time_block(df, keys).withColumns(neighbours).drop("_block")
    if SHARED_BLOCK_COLUMN in keys:
        return linked

    # Fill in cross-block neighbours with a second lag/lead over only the first and last row of each block.
    is_boundary = F.isnull("previous") | F.isnull("next")
    key_window = Window.partitionBy(*keys).orderBy(*sort_keys)
    boundary_rows = linked.filter(is_boundary).withColumns(
        {
            "previous": F.coalesce("previous", F.lag(point).over(key_window)),
            "next": F.coalesce("next", F.lead(point).over(key_window)),
        }
    )
    return linked.filter(~is_boundary).unionByName(boundary_rows)


def runs(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    continues: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows. Rows must be unique by keys and timestamp.

    `continues` takes two adjacent rows, as structs of `timestamp` and `columns`, and returns whether they
    belong to the same run; null is treated as false. The output has the keys, `size`, and such structs for
    the run's `first` and `last` row and for the `next` row after it (null for the key's latest run).
    """
    partial_runs = _runs_within_blocks(df, keys, columns, continues)

    # Only partial runs at a block boundary can belong to a longer run. The rest stay partitioned by block.
    is_block_start = F.col("piece") == 1
    interior_block = F.when(~is_block_start & F.isnotnull("next"), F.col("block"))
    merge_window = Window.partitionBy(*keys, "lane").orderBy("block", "piece")
    linked = partial_runs.withColumn("lane", interior_block).withColumns(
        {
            "previous": F.lag("last").over(merge_window),
            "next": F.coalesce("next", F.lead("first").over(merge_window)),
        }
    )
    extends_run = (
        is_block_start
        & F.isnotnull("previous")
        & continues(F.col("previous"), F.col("first"))
    )
    numbered = linked.withColumn(
        "run",
        F.count_if(~extends_run.eqNullSafe(True)).over(
            _cumulative_window(merge_window)
        ),
    )
    merged = numbered.groupBy(*keys, "lane", "run").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max_by("next", "last").alias("next"),
        F.sum("size").alias("size"),
    )
    return merged.select(*keys, "first", "last", "next", "size")


def _runs_within_blocks(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    continues: Callable[[Column, Column], Column],
) -> DataFrame:
    point, row_number = F.col("point"), F.col("piece")
    block_window = Window.partitionBy(*keys, "block").orderBy("timestamp")
    linked = with_time_block(df, keys).select(
        *keys,
        F.col("_block").alias("block"),
        "timestamp",
        F.struct("timestamp", *columns).alias("point")
    )
    linked = linked.withColumns(
        {
            "previous": F.lag(point).over(block_window),
            "next": F.lead(point).over(block_window),
            "piece": F.row_number().over(block_window),
        }
    )

    def is_run_boundary(earlier: str, later: str) -> Column:
        return ~(
            all_not_null(earlier, later) & continues(F.col(earlier), F.col(later))
        ).eqNullSafe(True)

    # After filtering to run boundaries, the first row of a multi-row run is directly followed by its last row.
    flagged = linked.withColumns(
        {
            "opens": is_run_boundary("previous", "point"),
            "closes": is_run_boundary("point", "next"),
        }
    )
    end_struct = F.struct(point.alias("last"), "next", row_number.alias("position"))
    run_end = F.when(F.col("closes"), end_struct).otherwise(
        F.lead(end_struct).over(block_window)
    )
    partial_runs = (
        flagged.filter(F.col("opens") | F.col("closes"))
        .withColumn("end", run_end)
        .filter("opens")
    )
    size = F.col("end.position") - row_number + 1
    return partial_runs.select(
        *keys,
        "block",
        "piece",
        point.alias("first"),
        "end.last",
        "end.next",
        size.alias("size")
    )


def _cumulative_window(window: WindowSpec, inclusive: bool = True) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )


def with_running_aggregate(
    df: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    keys: Sequence[str] = (),
    time: str = "timestamp",
    inclusive: bool = True,
    backwards: bool = False,
) -> DataFrame:
    """Add column `name` with the running sum, min or max (`agg_func`) of `value` per key, ordered by `time`.

    Rows must be unique by keys and time, and are scanned twice. `inclusive` controls whether the current row
    is included; `backwards` aggregates from the latest row to the earliest.
    """
    sort_order = F.desc_nulls_first if backwards else F.asc_nulls_first
    bucketed = df.withColumns(
        {"_block": time_bucket(time, block_width(df.sparkSession)), "_value": value}
    )
    block_totals = bucketed.groupBy(*keys, "_block").agg(
        agg_func("_value").alias("_value")
    )
    prefix_window = _cumulative_window(
        Window.partitionBy(*keys).orderBy(sort_order("_block")), inclusive=False
    )
    seed_rows = block_totals.withColumn(
        "_value", agg_func("_value").over(prefix_window)
    )

    # Seed each block with the aggregate of the preceding blocks. Seed rows have a null time, so they sort first.
    block_window = _cumulative_window(
        Window.partitionBy(*keys, "_block").orderBy(sort_order(time)), inclusive
    )
    seeded = bucketed.unionByName(seed_rows, allowMissingColumns=True)
    return seeded.select(
        *df.columns, agg_func("_value").over(block_window).alias(name)
    ).filter(F.isnotnull(time))


def with_busy_period(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `period`: the earliest start of each group of overlapping [`start`, `end`] intervals, per key.

    Intervals that touch belong to the same period. Keys and times must not be null. Rows are scanned more than once.
    """
    starts = intervals.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    with_max_end = with_running_aggregate(
        starts, "busy_until", F.max, F.col("end"), keys, "start", inclusive=False
    )
    period_start = F.when(
        F.isnull("busy_until") | (F.col("busy_until") < F.col("start")), F.col("start")
    )
    periods = with_running_aggregate(
        with_max_end, "period", F.max, period_start, keys, "start"
    ).select(*keys, "start", "period")
    return lookup_join(intervals, materialize(periods, "periods"), [*keys, "start"])
