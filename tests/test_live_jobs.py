"""Tests for stateful streaming jobs: results must not depend on batching, restarts or batch replay after a crash."""

import random
from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbflow.definitions import get_sql_definition
from kerbflow.feeds import EMERGENCY, GPS, VEHICLE, WEATHER
from kerbflow.sinks.outputs import AVAILABLE_NOW, StreamOutput
from kerbflow.sources.tables import read_history, read_messages, read_ticks, table_path
from kerbflow.streaming import (
    alerts,
    arrivals,
    deduplication,
    enrichment,
    hazards,
    upserts,
    windows,
)
from kerbflow.streaming.replay import replay_in_order
from tests.support import assert_same_rows, at, query_rows, collect_rows, run_sql


@pytest.fixture
def output(spark, root):
    return StreamOutput(spark, root, "job", AVAILABLE_NOW)


def run_until_caught_up(job, broker, output):
    query = job(broker.source.stream(output.spark), output)
    query.awaitTermination()
    return query


def with_crash_before_commit(job):
    """Wrap a job to simulate each previous run crashing after writing its last batch but before committing it."""

    def start_query(stream_df, output):
        commits = sorted(
            Path(output.checkpoint, "commits").glob("[0-9]*"),
            key=lambda path: int(path.name),
        )
        for last_commit in commits[-1:]:
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        return job(stream_df, output)

    return start_query


def shuffled_batches(data_dir, num_batches=3):
    messages = pq.read_table(table_path(data_dir, "topic_messages")).to_pylist()
    random.Random(1).shuffle(messages)
    return [messages[start::num_batches] for start in range(num_batches)]


def run_sql_definition(job, data_dir):
    return run_sql(get_sql_definition(job), data_dir)


def run_shuffled(job, data_dir, broker, output):
    for batch in shuffled_batches(data_dir):
        broker.add(batch)
        run_until_caught_up(with_crash_before_commit(job), broker, output)


def test_device_state_handles_out_of_order_data_and_batch_replay(
    awkward, broker, output
):
    run_shuffled(upserts.start_device_state, awkward, broker, output)
    assert_same_rows(
        upserts.read_device_state(output),
        run_sql_definition(upserts.upsert_device_state, awkward),
    )


def test_incident_register_handles_out_of_order_data_and_batch_replay(
    spark, awkward, broker, output
):
    job = partial(
        upserts.start_incident_register,
        landed_reports=read_history(spark, awkward, EMERGENCY),
    )
    run_shuffled(job, awkward, broker, output)
    assert_same_rows(
        upserts.read_incident_register(output),
        run_sql_definition(upserts.upsert_incident_register, awkward),
    )


def test_small_upserts_do_not_rewrite_large_table_on_every_batch(
    broker, output, as_if_large
):
    def list_settled_files():
        return {
            path
            for path in output.table().read().inputFiles()
            if "layer=settled" in path
        }

    sent_counts, files_per_batch = Counter(), []
    for minute, devices in enumerate(
        [range(10), [0, 10], [0, 11], [], [1, 12], [13, 14]]
    ):
        ticks = [
            {"device_id": str(device), "timestamp": at(minute), "location": [1, 2]}
            for device in devices
        ]
        sent_counts.update(tick["device_id"] for tick in ticks)
        broker.send(VEHICLE.topic, *ticks)
        run_until_caught_up(
            with_crash_before_commit(upserts.start_device_state), broker, output
        )
        assert_same_rows(
            upserts.read_device_state(output).select("device_id", "messages"),
            list(sent_counts.items()),
        )
        files_per_batch.append(list_settled_files())
    assert [files == files_per_batch[0] for files in files_per_batch] == [True] * 5 + [
        False
    ]


def test_incident_weather_handles_out_of_order_data_and_batch_replay(
    awkward, broker, output
):
    run_shuffled(enrichment.start_incident_weather, awkward, broker, output)
    expected = run_sql_definition(enrichment.stream_incident_weather, awkward)
    assert_same_rows(enrichment.read_incident_weather(output), expected)


@pytest.mark.parametrize(
    "job, defined, read, order",
    [
        (
            arrivals.start_arrival_cutoff,
            arrivals.stream_arrival_cutoff,
            read_ticks,
            "tick_id",
        ),
        (
            deduplication.start_deduplication,
            deduplication.stream_deduplicate_records,
            read_messages,
            "broker_time",
        ),
        (
            alerts.start_overdue_alerts,
            alerts.stream_overdue_incidents,
            read_messages,
            "broker_time",
        ),
        (
            hazards.start_hazard_warnings,
            hazards.stream_hazard_warnings,
            read_messages,
            "broker_time",
        ),
    ],
    ids=["arrivals", "deduplication", "overdue", "hazards"],
)
def test_order_dependent_jobs_handle_batch_replay(
    spark, awkward, output, job, defined, read, order
):
    replay_in_order(
        read(spark, awkward), order, with_crash_before_commit(job), output, batches=4
    )
    expected = run_sql_definition(defined, awkward)
    assert_same_rows(output.table().read().select(*expected.column_names), expected)


def test_late_weather_record_updates_next_day_report(broker, output):
    minutes_to_midnight = 12 * 60
    broker.send(
        EMERGENCY.topic,
        {
            "device_id": "d",
            "timestamp": at(minutes_to_midnight + 5),
            "status": "Active",
            "type": "Fire",
        },
    )
    run_until_caught_up(enrichment.start_incident_weather, broker, output)
    assert collect_rows(
        enrichment.read_incident_weather(output).select("weather_condition")
    ) == [(None,)]

    broker.send(
        WEATHER.topic,
        {
            "device_id": "d",
            "timestamp": at(minutes_to_midnight - 5),
            "weather_condition": "Rain",
        },
    )
    run_until_caught_up(enrichment.start_incident_weather, broker, output)
    assert collect_rows(
        enrichment.read_incident_weather(output).select("weather_condition")
    ) == [("Rain",)]


def test_weather_record_updates_only_reports_matching_device_and_time_window(
    broker, output
):
    reports = [("d", 5), ("d", 45), ("other", 5)]
    active_fields = {"status": "Active", "type": "Fire"}
    broker.send(
        EMERGENCY.topic,
        *(
            {"device_id": device, "timestamp": at(minute)} | active_fields
            for device, minute in reports
        ),
    )
    run_until_caught_up(enrichment.start_incident_weather, broker, output)
    broker.send(WEATHER.topic, {"device_id": "d", "timestamp": at()})
    run_until_caught_up(enrichment.start_incident_weather, broker, output)
    assert collect_rows(
        output.table().read().filter("revision = 1").select("device_id", "timestamp")
    ) == [("d", at(5))]


def test_batch_without_new_arrivals_writes_no_state_files(spark, output):
    def get_en_route_tick_ids(*ticks):
        batch_df = spark.createDataFrame(
            list(ticks), "tick_id long, device_id string, location array<double>"
        )
        return collect_rows(
            arrivals.filter_en_route_ticks(
                batch_df, output, arrivals.DESTINATION
            ).select("tick_id")
        )

    assert get_en_route_tick_ids((1, "d", [1.0, 1.0]), (2, "d", [16.0, 108.0])) == [
        (1,)
    ]
    files_before = set(Path(output.checkpoint).rglob("*"))
    assert get_en_route_tick_ids(
        (3, "d", [16.0, 108.0]), (4, "d", [1.0, 1.0]), (5, "other", [1.0, 1.0])
    ) == [(5,)]
    assert set(Path(output.checkpoint).rglob("*")) == files_before


def test_late_resolution_retracts_warning_and_expired_state_is_evicted(broker, output):
    base_record = {"device_id": "d", "incident_id": "i", "location": [15.5, 107.8]}
    broker.send(
        EMERGENCY.topic,
        base_record | {"timestamp": at(), "status": "Active", "type": "Fire"},
    )
    for minute in (1, 10):
        broker.send(
            VEHICLE.topic, base_record | {"timestamp": at(minute)}, received=at(minute)
        )
    run_until_caught_up(hazards.start_hazard_warnings, broker, output)
    assert_same_rows(
        output.table().read().select("timestamp", "stage"),
        [(at(1), "final"), (at(10), "provisional")],
    )

    broker.send(
        EMERGENCY.topic,
        base_record | {"timestamp": at(10), "status": "Resolved"},
        received=at(11),
    )
    for minute in (60, 61):
        broker.send(
            VEHICLE.topic, base_record | {"timestamp": at(minute)}, received=at(minute)
        )
        run_until_caught_up(hazards.start_hazard_warnings, broker, output)
    assert collect_rows(output.table().read().select("timestamp", "stage")) == [
        (at(1), "final")
    ]
    assert_same_rows(
        output.side_table("recent").read().select("timestamp"), [(at(60),), (at(61),)]
    )


def test_skewed_join_key_is_spread_across_tasks(broker, output):
    for feed in (VEHICLE, GPS):
        broker.send(feed.topic, *[{"device_id": "d", "timestamp": at()}] * 40)
    run_until_caught_up(windows.start_vehicle_gps_join, broker, output)
    rows_per_task = [
        count
        for _, count in collect_rows(
            output.read().groupBy("_metadata.file_name").count()
        )
    ]
    assert max(rows_per_task) < sum(rows_per_task) == 1600


def test_deduplication_drops_earlier_duplicate_from_lagging_partition(
    broker, output, monkeypatch
):
    for device, received in [("first seen", at(5)), ("lagging", at(0))]:
        # Simulate the system clock also moving backwards after the restart.
        monkeypatch.setattr(F, "current_timestamp", partial(F.lit, received))
        broker.send(GPS.topic, {"id": "a", "device_id": device}, received=received)
        run_until_caught_up(deduplication.start_deduplication, broker, output)
    assert collect_rows(output.table().read().select("device_id")) == [("first seen",)]


def test_incident_without_updates_alerts_once_just_after_deadline(
    broker, output, monkeypatch
):
    monkeypatch.delattr(F, "current_timestamp")
    report = {"incident_id": "i", "status": "Active", "type": "Fire"}
    steps = [
        (report, at(0), 0),
        (None, at(30), 0),
        (None, at(30, micros=1), 1),
        (report, at(99), 1),
    ]
    for payload, received, expected_alert_count in steps:
        broker.send(EMERGENCY.topic, payload, received=received)
        run_until_caught_up(alerts.start_overdue_alerts, broker, output)
        assert output.table().read().count() == expected_alert_count


def test_session_spans_restarts_and_closes_exactly_at_watermark(broker, output):
    steps = [
        ("d", at(0), 0),
        ("d", at(15), 0),
        ("other", at(32, micros=-1), 0),
        ("other", at(32), 1),
    ]
    for device, time, expected_closed_count in steps:
        broker.send(
            VEHICLE.topic, {"device_id": device, "timestamp": time}, received=time
        )
        run_until_caught_up(windows.start_driving_sessions, broker, output)
        assert output.read().count() == expected_closed_count
    assert collect_rows(output.read()) == [("d", at(0), at(15), 2, None)]


def test_stream_join_buffers_unmatched_records_and_evicts_expired_state(broker, output):
    output = replace(
        output,
        settings={
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
        },
    )
    broker.send(GPS.topic, {"id": "g", "device_id": "d", "timestamp": at()})
    run_until_caught_up(windows.start_vehicle_gps_join, broker, output)
    broker.send(
        VEHICLE.topic, {"id": "v", "device_id": "d", "timestamp": at()}, received=at(1)
    )
    for feed in (VEHICLE, GPS):
        broker.send(
            feed.topic, {"device_id": feed.name, "timestamp": at(60)}, received=at(60)
        )
    query = run_until_caught_up(windows.start_vehicle_gps_join, broker, output)

    assert collect_rows(output.read().select("vehicle_id", "gps_id")) == [("v", "g")]
    assert (
        query.lastProgress.stateOperators[0].numRowsTotal
        == 1 + windows.NUM_SALT_BUCKETS
    )


def assert_heavy_hitters(actual_rows, true_counts):
    totals = Counter()
    for (topic, _), count in true_counts.items():
        totals[topic] += count
    assert {row[:2] for row in actual_rows} >= {
        key for key, count in true_counts.items() if count >= 0.01 * totals[key[0]]
    }
    for topic, device, estimate, total in actual_rows:
        assert total == totals[topic]
        assert true_counts[topic, device] >= 0.005 * total
        assert abs(estimate - true_counts[topic, device]) <= 0.005 * total


def test_heavy_senders_are_detected_when_device_count_exceeds_sketch_capacity(
    broker, output
):
    senders = (
        ["steady"] * 410
        + [f"rare-{index}" for index in range(39_000)]
        + ["light"] * 190
        + [""] * 400
    )
    for start in range(0, len(senders), 20_000):
        broker.send(
            GPS.topic,
            *({"device_id": device} for device in senders[start : start + 20_000]),
        )
        run_until_caught_up(
            with_crash_before_commit(alerts.start_heavy_senders), broker, output
        )
    assert_heavy_hitters(
        collect_rows(output.table().read()),
        Counter((GPS.topic, device) for device in senders),
    )


def test_approx_heavy_senders_meets_error_bounds_on_sample_data(spark, sample):
    counts = query_rows(
        "-- uses: decoded\nSELECT topic, device_id, count(device_id) FROM decoded GROUP BY ALL",
        sample,
    )
    assert_heavy_hitters(
        collect_rows(alerts.approx_heavy_senders(spark, sample)),
        {row[:2]: row[2] for row in counts},
    )
