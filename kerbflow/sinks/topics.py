"""Sinks for keyed messages. Each message is routed by its `topic` column."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kerbflow.functions.payload import longest_string_bytes
from kerbflow.storage.files import Folder
from kerbflow.storage.scratch import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class SizeLimit:
    """Maximum size in bytes that a target accepts for a payload and for any string in it. None means unlimited."""

    payload_bytes: int | None = None
    string_bytes: int | None = None

    def objection(self) -> Column:
        """Return the rejection reason for a message, or null if it is within the limits."""
        size = F.octet_length("value")
        reasons = [F.lit(None).cast("string")]
        if self.payload_bytes is not None:
            reasons.append(
                F.when(
                    size > self.payload_bytes,
                    f"payload over {self.payload_bytes} bytes",
                )
            )
        if self.string_bytes is not None:
            too_long = (size > self.string_bytes) & (
                longest_string_bytes(F.col("value")) > self.string_bytes
            )
            reasons.append(F.when(too_long, f"string over {self.string_bytes} bytes"))
        return F.coalesce(*reasons)


NO_LIMIT = SizeLimit()
# Slightly below Kafka's default maximum message size, to leave room for the key and record overhead.
KAFKA_LIMIT = SizeLimit(payload_bytes=1_000_000)


class MessageTarget(Protocol):
    limit: SizeLimit

    def send(
        self, messages: DataFrame, topics: Sequence[str], batch_name: str | None = None
    ) -> dict[str, int]:
        """Send a batch of messages that are within the size limit and return the message count per topic.

        Targets that support idempotent writes deliver each `batch_name` only once, even if it is resent.
        """


def _observe_topic_counts(
    messages: DataFrame, topics: Sequence[str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    counts = [F.count_if(F.col("topic") == topic).alias(topic) for topic in topics]
    return (
        messages.select("topic", "key", "value").observe(observation, *counts),
        observation,
    )


@dataclass(frozen=True)
class KafkaTarget:
    """Writes messages to a Kafka cluster. Requires the `spark-sql-kafka-0-10` package.

    Delivery is at-least-once: a retried task resends its messages with the same ids.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    limit: SizeLimit = KAFKA_LIMIT

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            **self.options,
        }

    def send(
        self, messages: DataFrame, topics: Sequence[str], batch_name: str | None = None
    ) -> dict[str, int]:
        # The connector's batch writer doesn't report observed metrics, so collect them while materializing an outbox.
        observed_df, observation = _observe_topic_counts(messages, topics)
        materialize(observed_df, "outbox").write.format("kafka").options(
            **self.writer_options()
        ).save()
        return observation.get


@dataclass(frozen=True)
class FolderTarget:
    """Writes messages as Parquet partitioned by topic, readable by `LogSource`. Needs no broker; single writer only.

    Like a broker, it assigns each message a partition, an offset that increases across batches, and an ingestion
    time. Each batch is staged in an outbox and committed with a receipt file before its files are moved into the
    topic partitions.
    """

    path: str
    limit: SizeLimit = NO_LIMIT

    def send(
        self, messages: DataFrame, topics: Sequence[str], batch_name: str | None = None
    ) -> dict[str, int]:
        log_dir = Folder(messages.sparkSession, self.path)
        receipt_path = f"_receipts/{batch_name or uuid4().hex}.json"
        if not log_dir.exists(receipt_path):
            observed_df, observation = _observe_topic_counts(messages, topics)
            outbox = f"_outbox/{uuid4().hex}"
            _with_broker_metadata(
                observed_df, log_dir.count("_receipts")
            ).write.partitionBy("topic").parquet(f"{self.path}/{outbox}")
            log_dir.create_text(receipt_path, json.dumps([outbox, observation.get]))

        outbox, counts = json.loads(log_dir.read_text(receipt_path))
        for topic_dir in (
            child for child in log_dir.children(outbox) if child.startswith("topic=")
        ):
            for file in log_dir.children(f"{outbox}/{topic_dir}"):
                log_dir.move(f"{outbox}/{topic_dir}/{file}", f"{topic_dir}/{file}")
        return counts


def _with_broker_metadata(messages: DataFrame, batch_index: int) -> DataFrame:
    row_index = F.monotonically_increasing_id() % 2**_ROW_BITS
    return messages.withColumns(
        {
            "partition_no": F.spark_partition_id().cast("bigint"),
            "offset_no": row_index + (batch_index << _ROW_BITS),
            "broker_time": F.current_timestamp(),
        }
    )
