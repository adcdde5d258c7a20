"""Producer jobs that publish ticks and landed records as keyed messages, routed by topic."""

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.feeds import FEEDS, SHARED_COLUMNS, Feed
from kerbflow.functions.geo import DESTINATION, Destination
from kerbflow.operators.arrival import truncate_at_arrival
from kerbflow.operators.encoding import describe_messages, encode, fan_out
from kerbflow.operators.positions import with_position
from kerbflow.sinks.outputs import AVAILABLE_NOW, StreamOutput
from kerbflow.sinks.topics import NO_LIMIT, FolderTarget, MessageTarget
from kerbflow.sources.messages import LogSource
from kerbflow.sources.tables import (
    TICK_SCHEMA,
    read_history,
    read_ticks,
    union_feeds,
    stream_table,
    table_path,
)
from kerbflow.storage.scratch import materialize, new_scratch_path
from kerbflow.streaming.landing import land, read_landed
from kerbflow.streaming.replay import create_scratch_output

_log = logging.getLogger(__name__)


def publish(
    ticks: DataFrame,
    target: MessageTarget,
    destination: Destination = DESTINATION,
    feeds: Sequence[Feed] = FEEDS,
) -> dict[str, int]:
    """Publish one record per feed for each tick before its device's arrival, and return record counts by topic."""
    en_route_ticks = truncate_at_arrival(ticks, ("timestamp", "tick_id"), destination)
    return _publish_messages(fan_out(en_route_ticks, feeds), target, feeds)


def republish(
    read_records: Callable[[Feed], DataFrame],
    target: MessageTarget,
    feeds: Sequence[Feed] = FEEDS,
) -> dict[str, int]:
    """Republish landed records for a consumer that missed them, and return record counts by topic."""
    return _publish_messages(
        reduce(
            DataFrame.unionByName, (encode(read_records(feed), feed) for feed in feeds)
        ),
        target,
        feeds,
    )


def _publish_messages(
    messages: DataFrame, target: MessageTarget, feeds: Sequence[Feed]
) -> dict[str, int]:
    """Publish messages within the target's size limit and write the rest to the shared scratch directory."""
    validated_df = messages.withColumn("reason", target.limit.objection())
    if target.limit != NO_LIMIT:
        refused_df = materialize(validated_df.filter(F.isnotnull("reason")), "refused")
        if refused_counts := dict(refused_df.groupBy("topic").count().collect()):
            _log.warning(
                "refused %s; see %s",
                refused_counts,
                refused_df.inputFiles()[0].rpartition("/")[0],
            )
    delivered_counts = target.send(
        validated_df.filter(F.isnull("reason")), [feed.topic for feed in feeds]
    )
    _log.info("delivered %s", delivered_counts)
    return delivered_counts


def start_fan_out(
    ticks: DataFrame, output: StreamOutput, feeds: Sequence[Feed] = FEEDS
) -> StreamingQuery:
    """Fan out each streamed tick into one message per feed, written to the output directory for later ingestion.

    These messages have no broker partition or offset. `start_live_sender` assigns them and also supports Kafka.
    """
    return output.append(fan_out(ticks, feeds), partition_by=["topic"])


def publish_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending ticks up to each device's arrival and return one row per delivered message."""
    topics_path = new_scratch_path(spark, "topics")
    publish(read_ticks(spark, data_dir), FolderTarget(topics_path))
    return describe_messages(LogSource(topics_path).read(spark))


def replay_history_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the landed tables as messages and return one row per delivered message."""
    topics_path = new_scratch_path(spark, "topics")
    republish(
        lambda feed: read_history(spark, data_dir, feed), FolderTarget(topics_path)
    )
    return describe_messages(LogSource(topics_path).read(spark)).drop("device_id")


def stream_fan_out_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pending ticks to the five topics exactly once and return one row per delivered message."""
    output = create_scratch_output(spark, "topics")
    ticks = stream_table(
        spark, table_path(data_dir, "vehicle_ticks"), TICK_SCHEMA, paced=True
    )
    start_fan_out(ticks, output).awaitTermination()
    return describe_messages(LogSource(output.path).read(spark))


def publish_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from ticks to topics to landed tables, and return one row per landed record."""
    root = new_scratch_path(spark, "end-to-end")
    publish(read_ticks(spark, data_dir), FolderTarget(f"{root}/topics"))
    land(spark, LogSource(f"{root}/topics", paced=True), root, trigger=AVAILABLE_NOW)

    landed_df = union_feeds(lambda feed: read_landed(spark, root, feed))
    # A NaN coordinate is serialized as the string "NaN", which only Spark's lenient JSON parser converts back.
    positions_df = with_position(
        landed_df.withColumn("location", F.from_json("location", "array<double>"))
    )
    detail_columns = landed_df.drop("feed", *SHARED_COLUMNS).columns
    return positions_df.select(
        "feed", "id", "device_id", "timestamp", "lat", "lon", *detail_columns
    )
