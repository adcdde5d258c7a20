"""Streaming deduplication by record id within each feed, regardless of how late a producer retries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.feeds import FEEDS, Feed
from kerbflow.operators.decoding import decode_feeds
from kerbflow.sinks.outputs import StreamOutput
from kerbflow.sources.tables import BROKER_SORT_KEYS
from kerbflow.streaming.replay import run_in_broker_order


def start_deduplication(
    messages: DataFrame, output: StreamOutput, feeds: Sequence[Feed] = FEEDS
) -> StreamingQuery:
    """Append the first record for each id to the output table, partitioned by `feed`.

    `dropDuplicates` would keep an arbitrary row within a batch and shuffle all duplicates of an id to one task.
    Instead, the state store keeps a running count per id, pre-aggregated before the shuffle. An id is new if its
    count in the batch equals the running count, so neither clock skew nor a lagging partition can replace a
    record that was already emitted. There is no watermark: state is retained indefinitely, and the cost of a
    batch depends only on its own size.
    """
    keyed_df = decode_feeds(
        messages, ["id"], ["topic", *BROKER_SORT_KEYS, "value"], feeds
    ).filter(F.isnotnull("id"))
    running_counts = keyed_df.groupBy("id", "topic").agg(
        F.count("*").alias("copies_so_far")
    )
    candidates = keyed_df.select(
        "id", "topic", F.struct(*BROKER_SORT_KEYS, "value").alias("message")
    )
    table = output.table("feed")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_new = (F.count("message") == F.max("copies_so_far")).alias("is_new")
        deduped_df = (
            batch_df.groupBy("id", "topic")
            .agg(F.min("message").alias("first"), is_new)
            .filter("is_new")
        )
        table.append(
            decode_feeds(
                deduped_df.select("topic", "first.*"),
                keep=BROKER_SORT_KEYS,
                feeds=feeds,
            ),
            batch_id,
        )

    return output.maintain(
        running_counts.unionByName(candidates, allowMissingColumns=True),
        process_batch,
        "update",
    )


def stream_deduplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feeds in broker order and keep the first message for each id."""
    output = run_in_broker_order(
        spark, data_dir, FEEDS, start_deduplication, "unique_records"
    )
    return (
        output.table()
        .read()
        .select("feed", "id", "device_id", "timestamp", "partition_no", "offset_no")
    )
