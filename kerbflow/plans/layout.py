"""Date-partitioned feed tables: backfill from the broker log and file compaction."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import FEEDS, Feed
from kerbflow.functions.clock import utc_date
from kerbflow.functions.expressions import all_null
from kerbflow.operators.decoding import decode
from kerbflow.session import run_concurrently
from kerbflow.sources.messages import archived_log
from kerbflow.sources.tables import read_history, union_feeds
from kerbflow.storage.scratch import new_scratch_path
from kerbflow.storage.versioned import VersionedTable


class RowCountMismatch(RuntimeError):
    """Raised when a rewritten table's row count differs from its source. The rewrite is not published."""


def backfilled_table(spark: SparkSession, root: str, feed: Feed) -> VersionedTable:
    return VersionedTable(spark, f"{root}/{feed.name}", "broker_day")


def backfill(
    messages: DataFrame,
    root: str,
    start_date: date,
    end_date: date,
    feeds: Sequence[Feed] = FEEDS,
) -> None:
    """Decode messages received in the inclusive UTC date range into one table per feed, partitioned by `broker_day`.

    Partitions are overwritten atomically and other days are untouched, so reruns are idempotent. A day with
    no messages in the log (e.g. after retention expires) keeps its existing rows.
    """
    spark = messages.sparkSession
    start = datetime.combine(start_date, time.min, UTC)
    end = datetime.combine(end_date, time.max, UTC)
    messages_in_range = messages.filter(F.col("broker_time").between(start, end))
    with_broker_day = messages_in_range.withColumn(
        "broker_day", utc_date("broker_time")
    )

    def backfill_feed(feed: Feed) -> None:
        backfilled_table(spark, root, feed).replace_partitions(
            decode(with_broker_day, feed, keep=["broker_day"])
        )

    run_concurrently(spark, backfill_feed, feeds)


def compacted_table(spark: SparkSession, root: str, feed: Feed) -> VersionedTable:
    return VersionedTable(spark, f"{root}/{feed.name}", "event_date")


def compact(records: DataFrame, root: str, feed: Feed, read_once: bool = False) -> None:
    """Overwrite the feed's table under `root` with `records`, compacted and partitioned by UTC `event_date`.

    File size follows `spark.sql.adaptive.advisoryPartitionSizeInBytes`; large partitions span several files.
    Files from earlier runs become `unused_folders`; once those are deleted, the table is readable as plain Parquet.

    The written row count must match `records`. With `read_once`, the source count is observed during the write.
    The source is then recounted only on a mismatch, which a re-executed task can also cause.
    """
    observation = Observation()
    source = (
        records.observe(observation, F.count("*").alias("rows"))
        if read_once
        else records
    )

    def check_row_count(written: DataFrame) -> None:
        actual = written.count()
        # Spark may optimise the observation away when the input is empty.
        if read_once and actual and actual == observation.get["rows"]:
            return
        if actual != (expected := records.count()):
            raise RowCountMismatch(
                f"{feed.name}: wrote {actual} rows, but the source has {expected}"
            )

    with_event_date = source.withColumn("event_date", utc_date("timestamp"))
    compacted_table(records.sparkSession, root, feed).replace(
        with_event_date, check=check_row_count
    )


def _time_span() -> list[Column]:
    return [
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    ]


def backfill_by_broker_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all feeds from the broker log, rerun the first day, and return per-partition statistics."""
    root = new_scratch_path(spark, "backfill")
    messages = archived_log(data_dir).read(spark, [feed.topic for feed in FEEDS])
    date_bounds = [
        F.coalesce(utc_date(agg_fn("broker_time")), F.current_date())
        for agg_fn in (F.min, F.max)
    ]
    start_date, end_date = messages.agg(*date_bounds).first()
    backfill(messages, root, start_date, end_date)
    backfill(messages, root, start_date, start_date)

    backfilled = union_feeds(
        lambda feed: backfilled_table(spark, root, feed)
        .read()
        .withColumn("undecoded", all_null(*feed.columns))
    )
    return backfilled.groupBy("feed", "broker_day").agg(
        F.count("*").alias("records"),
        F.count_if("undecoded").alias("undecoded"),
        F.count_distinct("id").alias("distinct_ids"),
        *_time_span(),
    )


def compact_by_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed feeds by event date and return per-partition statistics."""
    root = new_scratch_path(spark, "compacted")
    run_concurrently(
        spark,
        lambda feed: compact(read_history(spark, data_dir, feed), root, feed),
        FEEDS,
    )

    compacted = union_feeds(
        lambda feed: compacted_table(spark, root, feed)
        .read()
        .select("*", "_metadata.file_name")
    )
    # Three distinct counts in one aggregation would expand the rows 4x, so two run on pre-aggregated data.
    group_keys = ["feed", "event_date"]
    partials = compacted.groupBy(*group_keys, "device_id", "file_name").agg(
        F.count("*").alias("records"), *_time_span()
    )
    id_counts = compacted.groupBy(*group_keys).agg(
        F.count_distinct("id").alias("distinct_ids")
    )
    return (
        partials.unionByName(id_counts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.sum("records").alias("records"),
            F.max("distinct_ids").alias("distinct_ids"),
            F.count_distinct("device_id").alias("devices"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.count_distinct("file_name").alias("files"),
        )
    )
