"""Exactly-once ingestion from topics into typed Parquet directories.

Each feed runs as a separate query with its own checkpoint, and every batch is map-only, so the job scales with
the source's partitions and a slow feed doesn't block the others.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.feeds import (
    EMERGENCY,
    FEEDS,
    GPS,
    SHARED_COLUMNS,
    TRAFFIC,
    VEHICLE,
    WEATHER,
    Feed,
)
from kerbflow.functions.clock import (
    MILLISECOND,
    floor_time,
    to_interval_string,
    shifted,
)
from kerbflow.operators.decoding import decode
from kerbflow.sinks.outputs import AVAILABLE_NOW, StreamOutput, Trigger
from kerbflow.sources.messages import MessageSource, archived_log
from kerbflow.sources.tables import union_feeds
from kerbflow.storage.scratch import new_scratch_path
from kerbflow.streaming.counters import (
    COUNTERS,
    CounterLog,
    read_counters,
    with_counters,
)
from kerbflow.streaming.supervisor import supervise

WATERMARK_DELAY = timedelta(minutes=2)


def read_feed(
    spark: SparkSession,
    source: MessageSource,
    feed: Feed,
    watermark: timedelta = WATERMARK_DELAY,
    counters: bool = False,
) -> DataFrame:
    """Read a feed as a typed stream, aliased by feed name, with `timestamp` as event time.

    The watermark drops no rows by itself; it only affects stateful operators added downstream.
    """
    records = decode(source.stream(spark, [feed.topic]), feed, keep=["value"])
    if counters:
        records = with_counters(records, feed)
    return (
        records.drop("value")
        .withWatermark("timestamp", to_interval_string(watermark))
        .alias(feed.name)
    )


def land(
    spark: SparkSession,
    source: MessageSource,
    root: str,
    feeds: Sequence[Feed] = FEEDS,
    *,
    trigger: Trigger = None,
    output_mode: str = "append",
    watermark: timedelta = WATERMARK_DELAY,
    counters: bool = False,
    stamp: Mapping[str, Column] | None = None,
) -> None:
    """Ingest the feeds concurrently into `<root>/data/<topic>`, resuming from `<root>/checkpoints/<topic>`.

    Returns once all queries have terminated, which requires the AVAILABLE_NOW trigger. Raises `FeedFailedError`
    if any feed fails and `CheckpointMismatch` if an output directory doesn't match its checkpoint. `counters`
    enables a `CounterLog`; `stamp` adds audit columns, such as a run number, to every row written by this run.
    """
    if output_mode != "append":
        raise ValueError(
            f"landed folders can only be appended to; output mode '{output_mode}' is not supported"
        )

    def start_feed(feed: Feed) -> StreamingQuery:
        records = read_feed(spark, source, feed, watermark, counters).withColumns(
            dict(stamp or {})
        )
        return StreamOutput(spark, root, feed.topic, trigger).append(records)

    counter_logs = {
        feed.name: CounterLog(spark, root, feed) for feed in feeds if counters
    }
    on_poll = (
        (lambda name, query: counter_logs[name].record(query)) if counters else None
    )
    supervise({feed.name: partial(start_feed, feed) for feed in feeds}, on_poll)


def read_landed(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Read the records from a feed's committed batches."""
    return StreamOutput(spark, root, feed.topic).read(feed.schema)


def read_delivery_totals(
    spark: SparkSession,
    root: str,
    feeds: Sequence[Feed] = FEEDS,
    watermark: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Return each feed's counter totals and resulting watermark across all batches landed under `root`."""
    feed_names_df = spark.range(1).select(
        F.explode(F.lit([feed.name for feed in feeds])).alias("feed")
    )
    return (
        feed_names_df.join(read_counters(spark, root), "feed", "left")
        .groupBy("feed")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTERS),
            shifted(floor_time(F.max("latest_time"), MILLISECOND), -watermark).alias(
                "watermark"
            ),
        )
    )


def _land_archive(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed], counters: bool = False
) -> str:
    root = new_scratch_path(spark, "landing")
    land(
        spark,
        archived_log(data_dir),
        root,
        feeds,
        trigger=AVAILABLE_NOW,
        counters=counters,
    )
    return root


def _land_single_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_landed(spark, _land_archive(spark, data_dir, [feed]), feed)


def land_five_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all feeds concurrently and return one row per message, with the columns common to all feeds."""
    root = _land_archive(spark, data_dir, FEEDS)
    return union_feeds(
        lambda feed: read_landed(spark, root, feed).select(*SHARED_COLUMNS)
    )


def land_vehicle_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest vehicle positions, speeds and details."""
    return _land_single_feed(spark, data_dir, VEHICLE)


def land_gps_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest GPS records. `location` is kept in the schema although devices rarely send it."""
    return _land_single_feed(spark, data_dir, GPS)


def land_traffic_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest roadside camera records, including their full snapshots."""
    return _land_single_feed(spark, data_dir, TRAFFIC)


def land_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest readings from on-board weather sensors."""
    return _land_single_feed(spark, data_dir, WEATHER)


def land_emergency_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incident reports."""
    return _land_single_feed(spark, data_dir, EMERGENCY)


def landing_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all feeds and return each feed's message, byte and error totals, along with its watermark."""
    return read_delivery_totals(
        spark, _land_archive(spark, data_dir, FEEDS, counters=True)
    )
