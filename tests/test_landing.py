"""Tests for the ingestion job: watermarks, restarts, supervision, counters and quarantine. Payloads are synthetic."""

import re
from functools import partial
from pathlib import Path
from shutil import copytree

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.feeds import FEEDS, GPS, TRAFFIC, VEHICLE, Feed
from kerbflow.sinks.outputs import AVAILABLE_NOW, CheckpointMismatch, StreamOutput
from kerbflow.sources import tables
from kerbflow.sources.messages import LogSource, StreamSource
from kerbflow.streaming.counters import CounterLog
from kerbflow.streaming.landing import (
    read_delivery_totals,
    land,
    read_feed,
    read_landed,
)
from kerbflow.streaming.quarantine import land_validated, read_verdicts
from kerbflow.streaming.supervisor import FeedFailedError, supervise
from tests.support import assert_same_rows, at, collect_rows

land_available_now = partial(land, trigger=AVAILABLE_NOW)


def read_landed_ids(spark, root, feed=VEHICLE):
    return sorted((row.id for row in read_landed(spark, root, feed).collect()), key=str)


def test_watermark_does_not_drop_late_or_null_timestamp_records(spark, broker, root):
    for minutes in (0, 60, -60, -120):
        broker.send(
            VEHICLE.topic, {"id": str(minutes), "timestamp": at(minutes)}, b"broken"
        )
    rate_limited_source = LogSource(broker.source.path, {"maxFilesPerTrigger": "1"})
    query = StreamOutput(spark, root, VEHICLE.topic, AVAILABLE_NOW).append(
        read_feed(spark, rate_limited_source, VEHICLE)
    )
    query.awaitTermination()

    assert query.lastProgress.eventTime["watermark"] == "2025-03-10T12:58:00.000Z"
    assert read_landed_ids(spark, root) == [
        "-120",
        "-60",
        "0",
        "60",
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("paced, batches", [(True, 3), (False, 1)])
def test_backlog_is_split_into_batches_only_when_rate_limited(
    spark, broker, root, monkeypatch, paced, batches
):
    monkeypatch.setattr(tables, "_BATCH_BYTES_PER_TASK", 1)
    for record_id in "abc":
        broker.send(VEHICLE.topic, {"id": record_id})
    land_available_now(
        spark, LogSource(broker.source.path, paced=paced), root, [VEHICLE]
    )
    assert (
        len(list(Path(root, "checkpoints", VEHICLE.topic, "commits").glob("[0-9]*")))
        == batches
    )
    assert read_landed_ids(spark, root) == ["a", "b", "c"]


def test_read_feed_uses_feed_name_as_alias(spark, broker):
    assert read_feed(spark, broker.source, GPS).select("gps.*").columns == GPS.columns


def test_custom_feed_lands_with_its_declared_schema(spark, broker, root):
    door_feed = Feed(
        "doors",
        "door_events",
        StructType.fromDDL("timestamp timestamp, open boolean, seats array<int>"),
    )
    broker.send(
        door_feed.topic,
        {"timestamp": at(), "open": True, "seats": [1, 2]},
        {"open": 3, "seats": []},
    )
    land_available_now(spark, broker.source, root, [door_feed])
    assert_same_rows(
        read_landed(spark, root, door_feed), [(at(), True, [1, 2]), (None, None, [])]
    )


def test_restart_lands_only_new_messages_and_preserves_existing_files(
    spark, broker, root
):
    def list_files_with_mtime():
        return {
            (path, path.stat().st_mtime_ns)
            for path in Path(root, "data", VEHICLE.topic).glob("*.parquet")
        }

    broker.send(VEHICLE.topic, {"id": "a"}, {"id": "a"})
    land_available_now(spark, broker.source, root, [VEHICLE])
    files_before = list_files_with_mtime()
    land_available_now(spark, broker.source, root, [VEHICLE])
    assert list_files_with_mtime() == files_before

    broker.send(VEHICLE.topic, {"id": "b"})
    land_available_now(spark, broker.source, root, [VEHICLE])
    assert list_files_with_mtime() > files_before
    assert read_landed_ids(spark, root) == ["a", "a", "b"]


@pytest.mark.parametrize("surviving", ["data", "checkpoints"])
def test_missing_output_or_checkpoint_raises_checkpoint_mismatch(
    spark, broker, root, tmp_path, surviving
):
    broker.send(VEHICLE.topic, {"id": "a"})
    land_available_now(spark, broker.source, root, [VEHICLE])
    copytree(Path(root, surviving), tmp_path / "half" / surviving)

    with pytest.raises(CheckpointMismatch):
        land(spark, broker.source, str(tmp_path / "half"), [GPS, VEHICLE])
    assert spark.streams.active == []


@pytest.mark.parametrize("mode", ["complete", "update"])
def test_non_append_output_modes_are_rejected_before_startup(spark, broker, root, mode):
    with pytest.raises(ValueError, match=mode):
        land(spark, broker.source, root, output_mode=mode)
    assert not Path(root).exists()


def test_failed_feed_is_reported_stops_all_queries_and_recovers_on_restart(
    spark, broker, root
):
    for feed in FEEDS:
        broker.send(feed.topic, {"id": "a"})
    broker.send(GPS.topic, b"fault")
    faulty_value = F.when(
        F.col("value") == b"fault", F.raise_error(F.lit("injected"))
    ).otherwise(F.col("value"))

    with pytest.raises(FeedFailedError, match="gps") as exc_info:
        land(
            spark,
            StreamSource(broker.source.stream(spark).withColumn("value", faulty_value)),
            root,
        )
    assert exc_info.value.feed == "gps"
    assert spark.streams.active == []
    assert read_landed_ids(spark, root, GPS) == []

    land_available_now(spark, broker.source, root)
    assert [read_landed_ids(spark, root, feed) for feed in FEEDS] == [
        ["a"],
        [None, "a"],
        ["a"],
        ["a"],
        ["a"],
    ]


def test_clean_feed_termination_leaves_other_feeds_running(spark, broker, root):
    queries, vehicle_active_flags = {}, []

    def start_query(feed, trigger):
        output = StreamOutput(spark, root, feed.topic, trigger)
        queries[feed.name] = output.append(read_feed(spark, broker.source, feed))
        return queries[feed.name]

    def on_poll(name, query):
        if name == "vehicle" and not queries["gps"].isActive:
            vehicle_active_flags.append(query.isActive)
            if len(vehicle_active_flags) == 3:
                query.stop()

    supervise(
        {
            "gps": partial(start_query, GPS, AVAILABLE_NOW),
            "vehicle": partial(start_query, VEHICLE, None),
        },
        on_poll,
    )
    assert vehicle_active_flags[:3] == [True, True, True]


def test_counters_accumulate_across_batches_and_restarts(spark, broker, root):
    source = LogSource(broker.source.path, {"maxFilesPerTrigger": "1"})
    timestamped_payload = b'{"timestamp":"2025-03-10T12:00:00.001999"}'
    broker.send(VEHICLE.topic, timestamped_payload, None)
    broker.send(VEHICLE.topic, b"{}")
    land_available_now(spark, source, root, [VEHICLE], counters=True)
    broker.send(VEHICLE.topic, b'{"id":"a"}')
    land_available_now(spark, source, root, [VEHICLE], counters=True)

    assert_same_rows(
        read_delivery_totals(spark, root, [VEHICLE, GPS]),
        [
            ("vehicle", 4, len(timestamped_payload) + 12, 2, 3, at(-2, micros=1000)),
            ("gps", 0, 0, 0, 0, None),
        ],
    )


def test_quarantine_preserves_raw_bytes_and_restart_adds_no_duplicates(
    spark, broker, root
):
    valid_record = {"id": "a", "device_id": "d", "timestamp": at()}
    broker.send(VEHICLE.topic, valid_record, b"\x00\xff")
    land_validated(spark, broker.source, root, [VEHICLE], AVAILABLE_NOW)
    broker.send("stray", valid_record)
    land_validated(
        spark, broker.source, root, [VEHICLE], AVAILABLE_NOW, strays=re.compile("str.*")
    )

    verdicts_df = read_verdicts(spark, root, [VEHICLE]).select(
        "offset_no", "verdict", "id"
    )
    assert_same_rows(
        verdicts_df,
        [(0, "ok", "a"), (1, "not_object", None), (2, "unknown_topic", None)],
    )
    replayed_df = LogSource(f"{root}/data/quarantine").read(spark, [VEHICLE.topic])
    assert collect_rows(replayed_df.select("value")) == [(b"\x00\xff",)]


def test_quarantine_ignores_other_feeds_and_unrelated_topics(spark, broker, root):
    for topic in (GPS.topic, "billing", "VEHICLE_DATA", "door_data"):
        broker.send(topic, b"{}")
    land_validated(
        spark,
        broker.source,
        root,
        [VEHICLE],
        AVAILABLE_NOW,
        strays=re.compile(".*_data"),
    )
    assert_same_rows(
        read_verdicts(spark, root, [VEHICLE]).select("topic"),
        [("VEHICLE_DATA",), ("door_data",)],
    )


def test_large_snapshot_is_not_truncated_and_each_message_is_routed_to_one_sink(
    spark, broker, root
):
    valid_record = {"id": "a", "device_id": "d", "timestamp": at()}
    broker.send(
        TRAFFIC.topic,
        {"snapshot": "x" * 25_000_000} | valid_record,
        b'{"id":"b","location":[15.5,None]}',
        valid_record,
    )
    land_validated(spark, broker.source, root, [TRAFFIC], AVAILABLE_NOW)
    verdicts_df = read_verdicts(spark, root, [TRAFFIC]).select(
        "offset_no", "verdict", "id"
    )
    assert_same_rows(
        verdicts_df, [(0, "ok", "a"), (1, "not_object", None), (2, "ok", "a")]
    )
    assert_same_rows(
        read_landed(spark, root, TRAFFIC).select(F.length("snapshot")),
        [(25_000_000,), (None,)],
    )


def test_counters_lost_between_commit_and_report_are_backfilled(
    spark, broker, root, monkeypatch
):
    broker.send(VEHICLE.topic, b"{}")
    land_available_now(spark, broker.source, root, [VEHICLE], counters=True)
    broker.send(VEHICLE.topic, b'{"id":"a"}', None)
    with monkeypatch.context() as patch:
        patch.setattr(CounterLog, "record", lambda *_: None)
        land_available_now(spark, broker.source, root, [VEHICLE], counters=True)
    land_available_now(spark, broker.source, root, [VEHICLE], counters=True)

    assert collect_rows(read_delivery_totals(spark, root, [VEHICLE])) == [
        ("vehicle", 3, 12, 2, 3, None)
    ]
    assert len(list(Path(root, "counters").glob("*.json"))) == 1
