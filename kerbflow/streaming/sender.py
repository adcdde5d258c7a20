"""Streaming producer that publishes ticks until their device arrives and tracks each record's delivery outcome."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.feeds import FEEDS, Feed
from kerbflow.functions.geo import DESTINATION, Destination
from kerbflow.operators.decoding import decode_feeds
from kerbflow.operators.encoding import fan_out
from kerbflow.operators.lookups import lookup_join
from kerbflow.sinks.outputs import StreamOutput
from kerbflow.sinks.topics import FolderTarget, MessageTarget, SizeLimit
from kerbflow.sources.messages import LogSource
from kerbflow.sources.tables import read_ticks
from kerbflow.storage.scratch import materialize
from kerbflow.storage.versioned import VersionedTable
from kerbflow.streaming.arrivals import filter_en_route_ticks
from kerbflow.streaming.replay import replay_in_order, create_scratch_output

ROADSIDE_LINK_LIMIT = SizeLimit(string_bytes=4096)

_log = logging.getLogger(__name__)


def start_live_sender(
    ticks: DataFrame,
    output: StreamOutput,
    target: MessageTarget,
    destination: Destination = DESTINATION,
    feeds: Sequence[Feed] = FEEDS,
) -> StreamingQuery:
    """Publish one record per feed for each tick received before its device's arrival.

    Records over the target's size limit are written to `refused_records_table`, and the rest are sent. The output
    table holds the `records` count per `batch_id`, `topic` and `outcome`. Each step is idempotent by batch id,
    so a restart doesn't repeat it; only a Kafka target may receive duplicates.
    """
    refused_table = refused_records_table(output)
    metrics_table = output.table()
    topics = [feed.topic for feed in feeds]
    outcome = (
        F.when(F.isnull("reason"), "delivered").otherwise("refused").alias("outcome")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages = fan_out(filter_en_route_ticks(batch_df, output, destination), feeds)
        validated_df = materialize(
            messages.withColumn("reason", target.limit.objection()), "outgoing"
        )
        if not refused_table.has_batch(batch_id):
            refused_table.append(validated_df.filter(F.isnotnull("reason")), batch_id)
        delivered_counts = target.send(
            validated_df.filter(F.isnull("reason")),
            topics,
            f"{output.query_id()}-{batch_id}",
        )
        counts_df = validated_df.groupBy("topic", outcome).agg(
            F.count("*").alias("records")
        )
        metrics_table.append(
            counts_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )
        _log.info("batch %d delivered %s", batch_id, delivered_counts)

    return output.maintain(ticks, process_batch)


def refused_records_table(output: StreamOutput) -> VersionedTable:
    """Return the sender's dead-letter table, which holds each refused message in full with its `reason`."""
    return VersionedTable(output.spark, f"{output.path}_refused")


def read_outcomes(
    output: StreamOutput, target: FolderTarget, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return all delivered and refused records, each with the `reported` count for its topic and outcome."""
    delivered_df = (
        LogSource(target.path)
        .read(output.spark)
        .withColumn("outcome", F.lit("delivered"))
    )
    refused_df = (
        refused_records_table(output).read().withColumn("outcome", F.lit("refused"))
    )
    delivery_columns = ["outcome", "partition_no", "offset_no"]
    messages = delivered_df.unionByName(refused_df, allowMissingColumns=True)
    records = decode_feeds(
        messages,
        ["device_id", "timestamp"],
        ["topic", "key", "value", *delivery_columns],
        feeds,
    )
    outcomes_df = records.select(
        "topic",
        "key",
        F.col("value").cast("string"),
        "device_id",
        "timestamp",
        *delivery_columns,
    )
    totals_df = (
        output.table()
        .read()
        .groupBy("topic", "outcome")
        .agg(F.sum("records").alias("reported"))
    )
    return lookup_join(outcomes_df, totals_df, ["topic", "outcome"])


def send_live_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pending ticks, up to each arrival, to a target with a string size limit; return one row per record."""
    output = create_scratch_output(spark, "deliveries")
    target = FolderTarget(f"{output.root}/log", ROADSIDE_LINK_LIMIT)
    replay_in_order(
        read_ticks(spark, data_dir),
        "tick_id",
        partial(start_live_sender, target=target),
        output,
    )
    return read_outcomes(output, target)
