"""Task sizing and broadcast heuristics. These affect performance only, never results."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbflow.functions.clock import DAY

TASK_ROWS_SETTING = "spark.kerbflow.taskRows"
BLOCK_SETTING = "spark.kerbflow.blockSeconds"

DEFAULT_TASK_ROWS = 1_000_000
MAX_BLOCK_WIDTH = timedelta(minutes=15)
# By default, adaptive query execution coalesces shuffle partitions smaller than this.
_MIN_PARTITION_BYTES = 2**20


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used as a proxy for cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is treated as a hot key and split across tasks."""
    return max(
        1, int(_get_positive_setting(spark, TASK_ROWS_SETTING, DEFAULT_TASK_ROWS))
    )


def block_width(spark: SparkSession) -> timedelta:
    """Return the time block width. By default, a key has at least as many blocks per day as shuffle partitions."""
    default_width = min(MAX_BLOCK_WIDTH, DAY / shuffle_partitions(spark))
    return timedelta(
        seconds=_get_positive_setting(
            spark, BLOCK_SETTING, default_width.total_seconds()
        )
    )


def cold_key_block_width(spark: SparkSession) -> timedelta:
    """Return the time block width for cold keys, which would otherwise get one block per tick on a large cluster."""
    is_configured = spark.conf.get(BLOCK_SETTING, None) is not None
    return (
        block_width(spark)
        if is_configured or 3 * block_width(spark) > MAX_BLOCK_WIDTH
        else MAX_BLOCK_WIDTH
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for `df` is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def doubled_partition_count(df: DataFrame) -> int:
    """Return twice the maximum shuffle partition count for `df`, for tasks that hold two sets of rows at once.

    Spark doesn't coalesce an explicit partition count, so the count is capped by estimated size for small tables.
    """
    spark = df.sparkSession
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    partitions_by_size = max(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_PARTITION_BYTES
    )
    return 2 * min(shuffle_partitions(spark), partitions_by_size)


def _get_positive_setting(spark: SparkSession, name: str, default: float) -> float:
    value = float(spark.conf.get(name, None) or default)
    if value <= 0:
        raise ValueError(f"{name} must be positive, not {value}")
    return value
