"""End-to-end CLI tests, from publishing ticks to compacting tables."""

import json
from collections import Counter

import pytest

from kerbflow import cli
from kerbflow.feeds import GPS
from kerbflow.plans.layout import backfilled_table, compacted_table
from kerbflow.sources.tables import read_ticks, table_path
from kerbflow.storage.versioned import VersionedTable
from kerbflow.streaming.landing import read_landed
from tests.support import at, collect_rows


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command, status=0):
        assert cli.main(command.split()) == status
        return capsys.readouterr().out

    return run_command


def test_ticks_are_published_landed_compacted_and_republished(
    spark, run, sample, root, monkeypatch
):
    monkeypatch.setenv("GPS_TOPIC", "fixes")
    published_counts = json.loads(
        run(
            f"publish --ticks {table_path(sample, 'vehicle_ticks')} --log {root}/log --feeds gps"
        )
    )
    run(f"land --log {root}/log --root {root} --feeds gps --once --counters")
    run(f"compact --landed {root} --root {root}/compacted --feeds gps")

    assert list(published_counts) == ["fixes"]
    assert (
        compacted_table(spark, f"{root}/compacted", GPS).read().count()
        == published_counts["fixes"]
        > 0
    )
    assert (
        json.loads(
            run(f"republish --landed {root} --log {root}/second-log --feeds gps")
        )
        == published_counts
    )


def test_fan_out_writes_ticks_to_directory(spark, run, sample, root):
    run(
        f"fan-out --ticks {table_path(sample, 'vehicle_ticks')} --root {root} --feeds gps --once"
    )
    topic_counts = Counter(
        row.topic for row in spark.read.parquet(f"{root}/data/topics").collect()
    )
    assert topic_counts == {GPS.topic: read_ticks(spark, sample).count()}
    run(f"live unique_records --log {root}/data/topics --root {root} --once", status=1)


def test_live_job_deduplicates_records_sent_twice(spark, run, sample, root):
    options = f"--ticks {table_path(sample, 'vehicle_ticks')} --log {root}/log --feeds gps --once"
    [first_report], [second_report] = (
        json.loads(run(f"send {options} --root {root}/{producer}")) for producer in "ab"
    )
    run(f"live unique_records --log {root}/log --root {root} --once")
    assert first_report == second_report
    assert (
        VersionedTable(spark, f"{root}/data/unique_records").read().count()
        == first_report["delivered"]
        > 0
    )


def test_live_jobs_use_topic_override(spark, run, broker, sample, root):
    broker.send("cars", {"device_id": "d", "timestamp": at(), "location": [1, 2]})
    input_options = f"--log {broker.folder} --topic vehicle=cars --tables {sample}"
    run(f"live device_state speeding_alerts {input_options} --root {root} --once")
    assert collect_rows(
        VersionedTable(spark, f"{root}/data/device_state").read().select("device_id")
    ) == [("d",)]


def test_quarantined_record_is_salvaged_and_landed(spark, run, broker, root):
    # Synthetic payload with deliberately misspelled field names.
    broker.send(
        GPS.topic, {"ID": "a", "deviceId": "d", "timestamp": at(), "speed": "12"}
    )
    run(f"land --log {broker.folder} --root {root} --feeds gps --once --validate")
    assert json.loads(
        run(f"salvage --landed {root} --log {root}/resent --feeds gps")
    ) == {GPS.topic: 1}
    run(f"land --log {root}/resent --root {root}/again --feeds gps --once --validate")
    assert collect_rows(read_landed(spark, f"{root}/again", GPS)) == [
        ("a", "d", at(), None, 12.0, None, None)
    ]


def test_erase_deletes_listed_device_from_compacted_and_landed_data(
    spark, run, broker, root, tmp_path
):
    broker.send(GPS.topic, {"device_id": "gone"}, {"device_id": ""})
    (tmp_path / "devices.txt").write_text("gone\n\n")
    run(f"land --log {broker.folder} --root {root} --feeds gps --once")
    run(f"compact --landed {root} --root {root}/compacted --feeds gps")
    assert "load=" in run(
        f"erase --root {root}/compacted --landed {root} --devices {tmp_path}/devices.txt --feeds gps"
    )
    assert collect_rows(read_landed(spark, root, GPS).select("device_id")) == [("",)]
    assert (
        run(
            f"reconcile --log {broker.folder} --landed {root} --output {root}/differences --feeds gps"
        )
        == "1\n"
    )
    assert collect_rows(
        compacted_table(spark, f"{root}/compacted", GPS).read().select("device_id")
    ) == [("",)]


def test_backfills_single_day(spark, run, broker, root):
    broker.send(GPS.topic, {"id": "a"})
    run(
        f"backfill --log {broker.folder} --root {root} --first-day 2025-03-10 --feeds gps"
    )
    assert backfilled_table(spark, root, GPS).read().count() == 1


def test_job_is_listed_and_writes_output(spark, run, sample, root):
    assert "feed_quality_report" in run("jobs")
    run(f"run feed_quality_report --tables {sample} --output {root}")
    assert spark.read.parquet(root).count() == 41


def test_land_fails_when_output_path_contains_unrelated_data(spark, run, broker, root):
    spark.range(1).write.parquet(f"{root}/data/gps_data")
    run(f"land --log {broker.folder} --root {root} --feeds gps --once", status=1)
