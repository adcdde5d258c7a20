"""Tests that skew mitigation distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from kerbflow import sizing
from kerbflow.catalog import jobs
from kerbflow.feeds import VEHICLE, WEATHER
from kerbflow.models.calibration import apply_calibration, fit_calibration
from kerbflow.operators.arrival import truncate_at_arrival
from kerbflow.operators.lookups import lookup_join
from kerbflow.operators.positions import track_points
from kerbflow.operators.sequences import (
    repartition_by_time_block,
    with_time_block,
    with_neighbours,
)
from kerbflow.operators.trips import TRIP_GAP
from kerbflow.plans.tracks import fill_positions, find_convoys
from kerbflow.session import default_settings
from kerbflow.sizing import TASK_ROWS_SETTING
from kerbflow.sources.tables import read_history
from kerbflow.storage.scratch import materialize
from tests.support import assert_matches_definition, assert_same_rows, collect_rows

# Disable broadcast joins and AQE partition coalescing so that shuffle partition sizes can be measured.
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    TASK_ROWS_SETTING: "20",
}


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def with_skewed_device_id(df):
    skewed_id = F.when(F.xxhash64("id") > 0, "shared").otherwise(F.col("device_id"))
    return df.withColumn("device_id", skewed_id).repartition(40)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    keys = (
        [("hot", 1)] * 60
        + [(None, 1)] * 40
        + [("hot but unknown", 1)] * 30
        + [("hot", 2), ("", None), ("cold", 1)]
    )
    df = spark.createDataFrame(
        [(7, *key) for key in keys], "payload int, name string, number int"
    )
    lookup_rows = [
        ("hot", 1, "a"),
        ("hot", 1, "b"),
        ("cold", 1, None),
        (None, 1, "c"),
        ("unused", 1, "d"),
    ]
    lookup_df = spark.createDataFrame(
        lookup_rows, "name string, number bigint, fact string"
    )

    actual = lookup_join(df, lookup_df, ["name", "number"], how)
    assert actual.columns[:3] == df.columns
    assert_same_rows(
        actual,
        collect_rows(
            df.join(lookup_df, ["name", "number"], how).select(*actual.columns)
        ),
    )


def test_truncate_at_arrival_distributes_hot_device_across_partitions(spark, sample):
    vehicles = with_skewed_device_id(read_history(spark, sample, VEHICLE))
    never_arrives = F.when(F.col("device_id") != "shared", F.col("location"))
    with default_settings(spark, CLUSTER_SETTINGS):
        assert (
            max_partition_fraction(
                truncate_at_arrival(vehicles.withColumn("location", never_arrives))
            )
            < 0.3
        )


def test_apply_calibration_distributes_hot_device_across_partitions(spark, sample):
    weather = with_skewed_device_id(read_history(spark, sample, WEATHER))
    calibration = fit_calibration(weather)
    with default_settings(spark, CLUSTER_SETTINGS):
        assert max_partition_fraction(apply_calibration(weather, calibration)) < 0.3


def test_fill_positions_distributes_duplicates_across_partitions(spark, sample):
    vehicles = read_history(spark, sample, VEHICLE)
    device, time = (
        vehicles.select("device_id", F.unix_micros("timestamp")).dropna().first()
    )
    duplicates_df = spark.range(4000, numPartitions=40).select(
        F.lit(device).alias("device_id"),
        F.timestamp_micros(time + 0 * F.col("id")).alias("timestamp"),
    )
    with default_settings(spark, CLUSTER_SETTINGS):
        assert max_partition_fraction(fill_positions(duplicates_df, vehicles)) < 0.3


def test_fill_positions_distributes_null_keys_across_partitions(spark, sample):
    null_keys_df = spark.createDataFrame(
        [(None, None)] * 4000, "device_id string, timestamp timestamp"
    ).repartition(40)
    with default_settings(spark, CLUSTER_SETTINGS):
        assert (
            max_partition_fraction(
                fill_positions(null_keys_df, read_history(spark, sample, VEHICLE))
            )
            < 0.3
        )


def test_only_hot_device_gets_narrow_time_blocks_on_large_cluster(
    spark, sample, monkeypatch
):
    points = materialize(track_points(read_history(spark, sample, VEHICLE)))
    expected = with_neighbours(points, ["device_id"])
    monkeypatch.setattr(sizing, "shuffle_partitions", lambda _: 2000)
    with default_settings(spark, {TASK_ROWS_SETTING: "400"}):
        blocks = (
            with_time_block(points, ["device_id"])
            .groupBy("device_id", "_block")
            .count()
        )
        assert with_neighbours(points, ["device_id"]).exceptAll(expected).isEmpty()
    boundary_fraction = F.sum(F.least("count", F.lit(2))) / F.sum("count")
    fractions = dict(
        blocks.groupBy(F.col("device_id") == "veh-00000000")
        .agg(boundary_fraction)
        .collect()
    )
    assert fractions[False] < 1 / 3 < 2 / 3 < fractions[True]


@pytest.mark.parametrize("task_rows, fullest", [(2000, 900), (200, 44)])
def test_shared_time_blocks_are_widened_only_within_task_row_limit(
    spark, monkeypatch, task_rows, fullest
):
    points = spark.range(900).select(
        F.lit("shared").alias("device_id"), F.timestamp_seconds("id").alias("timestamp")
    )
    monkeypatch.setattr(sizing, "shuffle_partitions", lambda _: 2000)
    with default_settings(spark, {TASK_ROWS_SETTING: task_rows}):
        blocks = with_time_block(
            repartition_by_time_block(points, ["device_id"], TRIP_GAP), ["device_id"]
        )
    assert blocks.groupBy("_block").count().agg(F.max("count")).first()[0] == fullest


def test_doubled_partition_count_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "shuffle_partitions", lambda _: 2000)
    small, medium, large = (
        sizing.doubled_partition_count(spark.range(num_rows))
        for num_rows in (0, 10**8, 10**12)
    )
    assert 2 * spark.sparkContext.defaultParallelism == small < medium < large == 4000


def test_find_convoys_avoids_self_join_explosion_for_stationary_hot_device(spark):
    def make_stationary_points(device, count, interval_micros):
        time = F.timestamp_micros(F.col("id") * interval_micros)
        columns = {
            "device_id": F.lit(device),
            "timestamp": time,
            "lat": F.lit(15.5),
            "lon": F.lit(107.8),
        }
        return spark.range(count).withColumns(columns).drop("id")

    # Joining the hot device's points to each other would take about 10^10 comparisons.
    convoys = find_convoys(
        make_stationary_points("flood", 600_000, 1000).unionByName(
            make_stationary_points("beside", 10, 60_000_000)
        )
    )
    assert collect_rows(convoys.drop("first_time", "last_time")) == [
        ("beside", "flood", 15_001 + 9 * 30_001, 10)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "camera_travel_times",
        "congestion_by_cell_hour",
        "convoy_pairs",
        "cut_tracks_at_arrival",
        "fill_gps_positions",
        "geofence_visits",
        "incident_nearest_snapshots",
        "incident_resolution_times",
        "link_duplicate_incidents",
        "merge_new_weather_records",
        "offload_snapshots",
        "publish_journeys",
        "stream_arrival_cutoff",
        "stream_incident_weather",
        "traffic_around_incidents",
        "upsert_incident_register",
        "watermark_lateness_audit",
    ],
)
def test_job_matches_definition_on_large_data_code_paths(
    spark, awkward, as_if_large, name
):
    assert_matches_definition(spark, jobs()[name], awkward)
