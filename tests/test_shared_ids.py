"""Tests for splitting a shared device ID into per-vehicle tracks, using readings with known ground truth."""

import random

from pyspark.sql import functions as F

from kerbflow.feeds import VEHICLE
from kerbflow.models.shared_ids import (
    assign_chains_to_tracks,
    split_shared_device_tracks,
    split_tracks,
)
from kerbflow.sources.tables import read_history
from tests.support import at, to_pandas, records


def test_concurrent_identical_vehicles_get_separate_tracks(spark):
    rng, rows = random.Random(4), []
    for i, make in enumerate(["Orvo", "Orvo", " ORVO", "Pell"]):
        seconds = rng.uniform(0, 60)
        for tick in range(30):
            seconds += rng.uniform(30, 60) * (2 if tick == 9 else 1)
            location = f"[{15.45 + seconds * 7.5e-5},{107.7 + 0.03 * i}]"
            attributes = {
                "make": make,
                "model": "m",
                "year": None if tick == 5 else 2020,
                "fuel_type": "Petrol",
            }
            reading = {
                "id": str(i),
                "device_id": "shared",
                "timestamp": at(seconds=seconds),
                "location": location,
            }
            rows.append(reading | attributes | {"speed": 30.0})
    tracks = to_pandas(split_tracks(records(spark, VEHICLE, rows + rows[:3])))
    assert len(tracks) == 123
    assert sorted(tracks.groupby("track_id").id.unique().map(list)) == [
        ["0"],
        ["1"],
        ["2"],
        ["3"],
    ]


def make_northbound_readings(device, vehicle_id, times, lon=107.7):
    """Return synthetic readings for a vehicle travelling north at 30 km/h."""
    attributes = {
        "make": "Orvo",
        "model": "m",
        "year": 2020,
        "fuel_type": "Petrol",
        "speed": 30.0,
    }
    points = [
        {"timestamp": at(seconds=time), "location": f"[{15.45 + time * 7.5e-5},{lon}]"}
        for time in times
    ]
    return [
        {"id": vehicle_id, "device_id": device} | attributes | point for point in points
    ]


def test_splits_briefly_overlapping_or_nearby_identical_vehicles_but_not_single_vehicle(
    spark,
):
    ticks = range(0, 800, 40)
    rows = make_northbound_readings("brief", "a", ticks) + make_northbound_readings(
        "brief", "b", range(740, 1500, 40), 107.76
    )
    rows += make_northbound_readings("close", "c", ticks) + make_northbound_readings(
        "close", "d", range(20, 800, 40), 107.704
    )
    rows += make_northbound_readings("in step", "e", ticks) + make_northbound_readings(
        "in step", "f", ticks, 107.704
    )
    single_vehicle = make_northbound_readings("lone", "g", range(0, 600, 30))
    rows += [
        *single_vehicle,
        single_vehicle[3] | {"timestamp": at(seconds=92)},
        *make_northbound_readings("lone", "g", [300], 107.703),
    ]
    tracks = to_pandas(split_tracks(records(spark, VEHICLE, rows)))
    assert sorted(tracks.groupby("track_id").id.unique().map(list)) == [
        [vehicle_id] for vehicle_id in "abcdefg"
    ]


def test_assigns_tracks_over_long_busy_period_without_apply_in_pandas(
    spark, monkeypatch
):
    monkeypatch.setattr("pyspark.sql.GroupedData.applyInPandas", None)
    rng = random.Random(7)
    starts = [rng.randrange(400) for _ in range(300)]
    spans = {
        f"{i:03}": (start, start + rng.randint(1, 6)) for i, start in enumerate(starts)
    }
    spans["long"] = (0, 300)

    expected, free_tracks, num_active = {}, [], 0
    for _, is_end, name in sorted(
        (span[is_end], is_end, name)
        for name, span in spans.items()
        for is_end in (0, 1)
    ):
        if is_end:
            num_active -= 1
            free_tracks = [*free_tracks, expected[name]] if num_active else []
        else:
            expected[name] = free_tracks.pop() if free_tracks else num_active
            num_active += 1

    rows = [
        ("shared", "alike", name, *(at(seconds=60 * minute) for minute in span))
        for name, span in spans.items()
    ]
    schema = "device_id string, vehicle string, component string, start timestamp, end timestamp"
    assert sorted(
        assign_chains_to_tracks(spark.createDataFrame(rows, schema)).collect()
    ) == sorted(expected.items())


def test_split_tracks_recovers_stored_devices_merged_under_one_id(spark, sample):
    vehicles = read_history(spark, sample, VEHICLE).where(
        F.col("device_id").rlike("^veh-(?!00000000)[0-9a-f]+$")
    )
    tracks = to_pandas(
        split_tracks(
            vehicles.withColumns(
                {"id": F.col("device_id"), "device_id": F.lit("shared")}
            )
        )
    )
    dominant_vehicle_counts = (
        tracks.groupby(["track_id", "id"]).size().groupby("track_id").max()
    )
    dominant_track_counts = (
        tracks.groupby(["track_id", "id"]).size().groupby("id").max()
    )
    assert (
        min(dominant_vehicle_counts.sum(), dominant_track_counts.sum())
        > 0.9 * len(tracks)
        > 1000
    )


def test_every_usable_edge_case_reading_gets_track_id(spark, awkward):
    valid_df = read_history(spark, awkward, VEHICLE).dropna(
        subset=["device_id", "timestamp"]
    )
    assert (
        split_shared_device_tracks(spark, awkward)
        .where(F.isnotnull("track_id"))
        .count()
        == valid_df.count()
    )
