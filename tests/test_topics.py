"""Tests for message sources and sinks. The Kafka connector itself is not covered because it requires a broker."""

import json
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from kerbflow.feeds import select_feeds
from kerbflow.functions.geo import Destination
from kerbflow.sinks.outputs import AVAILABLE_NOW, StreamOutput
from kerbflow.sinks.topics import FolderTarget, KafkaTarget, SizeLimit
from kerbflow.sources.messages import KafkaSource, LogSource, from_kafka_rows
from kerbflow.sources.tables import (
    MESSAGE_SCHEMA,
    TICK_SCHEMA,
    read_ticks,
    stream_table,
    table_path,
)
from kerbflow.storage.files import Folder
from kerbflow.streaming.publishing import publish, start_fan_out
from kerbflow.streaming.sender import (
    read_outcomes,
    refused_records_table,
    send_live_journeys,
    start_live_sender,
)
from tests.support import assert_same_rows, at, query_rows, collect_rows


def test_kafka_source_uses_earliest_offsets_unless_overridden():
    assert KafkaSource("host:9092").reader_options(["a", "b"]) == {
        "kafka.bootstrap.servers": "host:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
    }
    assert (
        KafkaSource("host:9092", {"startingOffsets": "latest"}).reader_options()[
            "startingOffsets"
        ]
        == "latest"
    )


def test_kafka_target_routes_by_topic_column():
    assert KafkaTarget("host:9092").writer_options() == {
        "kafka.bootstrap.servers": "host:9092",
        "kafka.acks": "all",
    }


def test_from_kafka_rows_maps_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    messages_df = from_kafka_rows(
        spark.createDataFrame([(b"k", b"v", "t", 1, 2, at(), 0)], kafka_schema)
    )
    assert messages_df.dtypes == spark.createDataFrame([], MESSAGE_SCHEMA).dtypes
    assert collect_rows(messages_df) == [("t", 1, 2, at(), "k", b"v")]


def test_publish_returns_delivered_counts_per_topic(spark, sample, root):
    ticks_df = read_ticks(spark, sample)
    feeds = select_feeds(["vehicle", "gps"], {"gps": "city.gps"})
    delivered_counts = publish(
        ticks_df, FolderTarget(root), Destination(1e9, 1e9), feeds
    )

    valid_count = ticks_df.dropna(subset=["device_id", "timestamp"]).count()
    assert delivered_counts == {"vehicle_data": valid_count, "city.gps": valid_count}
    assert (
        Counter(row.topic for row in LogSource(root).read(spark).collect())
        == delivered_counts
    )


def test_fan_out_restart_produces_no_duplicates(spark, sample, root):
    output = StreamOutput(spark, root, "topics", AVAILABLE_NOW)
    for _ in range(2):
        start_fan_out(
            stream_table(spark, table_path(sample, "vehicle_ticks"), TICK_SCHEMA),
            output,
        ).awaitTermination()
    assert output.read().count() == 5 * read_ticks(spark, sample).count()


def test_folder_target_assigns_unique_offsets_and_skips_oversized_messages(
    spark, awkward, root
):
    ticks_df = read_ticks(spark, awkward)
    feeds = select_feeds(["traffic"])
    limits = [SizeLimit(), SizeLimit(payload_bytes=1000)]
    baseline, capped = (
        publish(ticks_df, FolderTarget(root, limit), Destination(1e9, 1e9), feeds)
        for limit in limits
    )
    offsets_df = (
        LogSource(root)
        .read(spark)
        .dropna()
        .select("partition_no", "offset_no")
        .distinct()
    )
    assert baseline["traffic_data"] > capped["traffic_data"] > 0
    assert offsets_df.count() == baseline["traffic_data"] + capped["traffic_data"]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_live_sender_reports_delivery_outcome_for_every_record(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """-- uses: tick_messages
        WITH passed AS (
            SELECT tick_id FROM ticks WHERE device_id IS NOT NULL
            QUALIFY NOT bool_or(arrives) OVER (PARTITION BY device_id ORDER BY tick_id)
        )
        SELECT key, value FROM tick_messages WHERE split_part(key, '-', 2)::BIGINT IN (FROM passed)"""

    def normalize_json(payload):
        return json.dumps(json.loads(payload, parse_int=float), sort_keys=True)

    rows = send_live_journeys(spark, data_dir).toArrow().to_pylist()
    expected = [
        (key, normalize_json(value)) for key, value in query_rows(sql, data_dir)
    ]
    assert sorted((row["key"], normalize_json(row["value"])) for row in rows) == sorted(
        expected
    )
    outcome_counts = Counter((row["topic"], row["outcome"]) for row in rows)
    for row in rows:
        fields = json.loads(row["value"]).values()
        is_oversized = any(
            isinstance(field, str) and len(field.encode()) > 4096 for field in fields
        )
        assert (
            is_oversized == (row["outcome"] == "refused") == (row["offset_no"] is None)
        )
        assert row["reported"] == outcome_counts[row["topic"], row["outcome"]]
    offsets = [
        (row["topic"], row["partition_no"], row["offset_no"])
        for row in rows
        if row["outcome"] == "delivered"
    ]
    assert len(offsets) == len(set(offsets))


def test_live_sender_delivers_exactly_once_after_mid_delivery_failure(
    spark, root, monkeypatch
):
    rows = [
        (1, "d", [1.0, 1.0], "long enough" * 9),
        (2, "d", [1.0, 1.0], "short"),
        (3, "d", [16.0, 108.0], "short"),
    ]
    schema = "tick_id long, device_id string, location array<double>, snapshot string"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/ticks")
    output = StreamOutput(spark, root, "deliveries", AVAILABLE_NOW)
    feeds = select_feeds(["gps", "traffic"])
    target = FolderTarget(f"{root}/log", SizeLimit(string_bytes=50))

    def run_sender():
        ticks_df = stream_table(spark, f"{root}/ticks", TICK_SCHEMA)
        start_live_sender(ticks_df, output, target, feeds=feeds).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "move", Mock(side_effect=OSError))
        run_sender()
    run_sender()
    assert_same_rows(
        read_outcomes(output, target, feeds).select("key", "outcome", "reported"),
        [
            ("gps_data-1", "delivered", 2),
            ("gps_data-2", "delivered", 2),
            ("traffic_data-1", "refused", 1),
            ("traffic_data-2", "delivered", 1),
        ],
    )
    assert collect_rows(refused_records_table(output).read().select("reason")) == [
        ("string over 50 bytes",)
    ]
