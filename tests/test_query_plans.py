"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from kerbflow import sizing
from kerbflow.feeds import VEHICLE
from kerbflow.operators.decoding import decode
from kerbflow.operators.encoding import fan_out
from kerbflow.plans import journeys, quality, tracks, traffic
from kerbflow.session import default_settings
from kerbflow.sources.tables import read_messages, read_ticks


@pytest.fixture
def plan(spark, capsys):
    def get_physical_plan(df):
        with default_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_filters_on_decoded_fields_do_not_reparse_json(spark, sample, plan):
    records = decode(
        read_messages(spark, sample), VEHICLE, ["id", "device_id", "timestamp"]
    )
    plan_text = plan(
        records.filter(
            F.isnotnull("id") & F.isnotnull("device_id") & F.isnotnull("timestamp")
        )
    )
    # Every payload is parsed once; only malformed payloads reach the second from_json.
    assert plan_text.count("from_json") == plan(records).count("from_json") == 2
    assert (
        len(
            re.findall(
                r"WHEN isnotnull\(\S+_fault\) THEN (?:cast\()?from_json", plan_text
            )
        )
        == 1
    )
    assert "Exchange" not in plan_text
    assert "EqualTo(topic,vehicle_data)" in plan_text
    assert "ReadSchema: struct<topic:string,value:binary>" in plan_text


def test_fan_out_uses_single_scan_without_shuffle(spark, sample, plan):
    plan_text = plan(fan_out(read_ticks(spark, sample)))
    assert plan_text.count("FileScan") == 1
    assert "Exchange" not in plan_text


def test_trip_summaries_prune_unused_columns(spark, sample, plan):
    plan_text = plan(journeys.trip_summaries(spark, sample))
    assert re.findall("ReadSchema: (.*)", plan_text) == [
        "struct<device_id:string,timestamp:timestamp,location:string>"
    ]


@pytest.mark.parametrize("partitions", [8, 2000])
def test_geofence_visits_reuse_time_block_partitioning(
    spark, sample, plan, monkeypatch, partitions
):
    monkeypatch.setattr(sizing, "shuffle_partitions", lambda _: partitions)
    plan_text = plan(tracks.geofence_visits(spark, sample))
    # Three shuffles: deduplicate readings, partition by time block, and merge partial visits.
    assert plan_text.count("Exchange hashpartitioning") == 3
    assert "Union" not in plan_text


def test_fill_gps_positions_uses_single_shuffle(spark, sample, plan):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(tracks.fill_gps_positions(spark, sample))
    assert plan_text.count("Exchange") == plan_text.count("Sort") == 1
    assert plan_text.count("FileScan") == 2


@pytest.mark.parametrize(
    "job",
    [
        tracks.cut_tracks_at_arrival,
        tracks.fill_gps_positions,
        tracks.geofence_visits,
        tracks.convoy_pairs,
        traffic.speed_by_weather,
        quality.frozen_cameras,
    ],
    ids=lambda job: job.__name__,
)
def test_job_needs_no_broadcast_cartesian_product_or_python_udf(
    spark, sample, plan, job
):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.findall(
            "Broadcast|Cartesian|SinglePartition|Python", plan(job(spark, sample))
        )
