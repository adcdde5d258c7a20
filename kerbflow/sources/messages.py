"""Sources of topic messages. All return the MESSAGE_SCHEMA columns, so jobs can run on any of them.

A `paced` source is rate-limited: it reads a backlog in micro-batches sized to the cluster, so a failure only
reprocesses one batch. These batches don't preserve broker order across partitions or files, so jobs that depend
on that order need an unpaced source.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import FEEDS, Feed
from kerbflow.sizing import shuffle_partitions, task_rows
from kerbflow.sources.tables import (
    BROKER_SORT_KEYS,
    MESSAGE_SCHEMA,
    stream_table,
    table_path,
)

# Topic names, or a pattern that must match the full topic name.
Topics = Sequence[str] | re.Pattern

ANY_TOPIC = re.compile("(?s:.*)")


class MessageSource(Protocol):
    def stream(self, spark: SparkSession, topics: Topics = ANY_TOPIC) -> DataFrame:
        """Stream the topics from the earliest message, unless resuming from a checkpoint."""


def _filter_topics(messages: DataFrame, topics: Topics) -> DataFrame:
    if not isinstance(topics, re.Pattern):
        return messages.filter(F.col("topic").isin(*topics))
    return (
        messages
        if topics is ANY_TOPIC
        else messages.filter(F.col("topic").rlike(rf"\A(?:{topics.pattern})\z"))
    )


def with_standard_topics(messages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Replace the feeds' custom topic names with the standard ones, for jobs that expect the standard names."""
    standard_topics = {feed.name: feed.topic for feed in FEEDS}
    renames = {
        feed.topic: standard_topics[feed.name]
        for feed in feeds
        if feed.topic != standard_topics[feed.name]
    }
    return messages.replace(renames, subset=["topic"]) if renames else messages


def require_broker_metadata(messages: DataFrame) -> DataFrame:
    """Add a runtime check that fails the query if a message has a null partition, offset or broker time."""
    error_expr = F.raise_error(
        F.lit(
            "live jobs need partition_no, offset_no and broker_time, which this log lacks"
        )
    )
    return messages.withColumns(
        {name: F.coalesce(name, error_expr) for name in BROKER_SORT_KEYS}
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Rename and cast the columns from Spark's Kafka connector to match MESSAGE_SCHEMA."""
    return kafka_df.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").cast("string").alias("key"),
        "value",
    )


@dataclass(frozen=True)
class KafkaSource:
    """Reads messages from a Kafka cluster. Requires the `spark-sql-kafka-0-10` package.

    `options` are passed to the connector. Unless overridden there, hot partitions are split across tasks.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    paced: bool = False

    def reader_options(self, topics: Topics = ANY_TOPIC) -> dict[str, str]:
        is_pattern = isinstance(topics, re.Pattern)
        subscription = (
            {"subscribePattern": topics.pattern}
            if is_pattern
            else {"subscribe": ",".join(topics)}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            **subscription,
            **self.options,
        }

    def since(self, start: datetime) -> "KafkaSource":
        """Return a copy of this source that reads each partition from its first message at or after `start`."""
        start_ms = int(start.timestamp() * 1000)
        start_options = {
            "startingTimestamp": str(start_ms),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return replace(self, options={**self.options, **start_options})

    def stream(self, spark: SparkSession, topics: Topics = ANY_TOPIC) -> DataFrame:
        reader = spark.readStream.options(maxRecordsPerPartition=task_rows(spark))
        if self.paced:
            reader = reader.options(
                maxOffsetsPerTrigger=task_rows(spark) * shuffle_partitions(spark)
            )
        return from_kafka_rows(
            reader.format("kafka").options(**self.reader_options(topics)).load()
        )

    def read(self, spark: SparkSession, topics: Topics = ANY_TOPIC) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        reader = spark.read.options(maxRecordsPerPartition=task_rows(spark))
        return from_kafka_rows(
            reader.format("kafka").options(**self.reader_options(topics)).load()
        )


@dataclass(frozen=True)
class LogSource:
    """Reads messages from Parquet: an archived broker log or the output of a `FolderTarget`.

    `options` are passed to Spark's file source, for example `maxBytesPerTrigger`.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    paced: bool = False

    def stream(self, spark: SparkSession, topics: Topics = ANY_TOPIC) -> DataFrame:
        return _filter_topics(
            stream_table(spark, self.path, MESSAGE_SCHEMA, self.paced, **self.options),
            topics,
        )

    def read(self, spark: SparkSession, topics: Topics = ANY_TOPIC) -> DataFrame:
        """Read all stored messages as a batch DataFrame."""
        return _filter_topics(
            spark.read.schema(MESSAGE_SCHEMA).parquet(self.path), topics
        )


@dataclass(frozen=True)
class StreamSource:
    """Wraps any streaming DataFrame of messages. Landing requires only the `topic` and `value` columns."""

    messages: DataFrame

    def stream(self, spark: SparkSession, topics: Topics = ANY_TOPIC) -> DataFrame:
        return _filter_topics(self.messages, topics)


def archived_log(data_dir: str) -> LogSource:
    """Return a rate-limited source for a deployment's archived message log."""
    return LogSource(table_path(data_dir, "topic_messages"), paced=True)
