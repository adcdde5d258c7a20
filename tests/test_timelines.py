"""Tests comparing block-partitioned time series operators and percentiles against brute-force results."""

import random
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.feeds import GPS, VEHICLE
from kerbflow.operators.asof import asof_join
from kerbflow.operators.percentiles import exact_percentiles
from kerbflow.operators.positions import track_points
from kerbflow.operators.sequences import (
    runs,
    with_busy_period,
    with_neighbours,
    with_running_aggregate,
)
from kerbflow.plans.journeys import trip_summaries
from kerbflow.plans.tracks import fill_gps_positions, fill_positions, find_visits
from kerbflow.session import default_settings
from kerbflow.sizing import TASK_ROWS_SETTING
from kerbflow.sources.tables import GEOFENCE_SCHEMA
from tests.support import assert_matches_definition, assert_same_rows, at, records

SCHEMA = "device_id string, timestamp timestamp, level int"


@pytest.fixture(scope="module")
def timelines():
    """Return time-ordered rows for three devices: one dense, one sparse (years apart) and one with a single row."""
    rng = random.Random(3)
    seconds = {
        "hot": rng.sample(range(4000), 600),
        "": rng.sample(range(-(2 * 10**9), 10**8), 20),
        "lone": [0],
    }
    return {
        device: [
            (device, at(seconds=offset), rng.choice([1] * 6 + [2, None]))
            for offset in sorted(offsets)
        ]
        for device, offsets in seconds.items()
    }


@pytest.fixture
def rows(spark, timelines, any_block_width):
    return spark.createDataFrame(
        [row for timeline in timelines.values() for row in reversed(timeline)], SCHEMA
    )


def test_with_neighbours_links_rows_across_blocks(rows, timelines):
    expected = []
    for device, timeline in timelines.items():
        timestamps = [None, *(ts for _, ts, _ in timeline), None]
        expected += [
            (device, *triple)
            for triple in zip(timestamps, timestamps[1:], timestamps[2:])
        ]
    result_df = with_neighbours(rows, ["device_id"])
    assert_same_rows(
        result_df.select(
            "device_id", "previous.timestamp", "timestamp", "next.timestamp"
        ),
        expected,
    )


def test_busy_period_spans_all_overlapping_intervals(spark, any_block_width):
    # (device, start, end, expected busy period start), with times in minutes.
    cases = [
        ("a", 0, 90, 0),
        ("a", 0, 1, 0),
        ("a", 30, 31, 0),
        ("a", 90, 95, 0),
        ("a", 96, 99, 96),
    ]
    cases += [
        ("a", 96, 99, 96),
        ("a", 9000, 9000, 9000),
        ("b", 30, 40, 30),
        ("b", 50, 60, 50),
    ]
    expected = [(device, *map(at, minutes)) for device, *minutes in cases]
    input_df = spark.createDataFrame(
        [row[:3] for row in expected],
        "device_id string, start timestamp, end timestamp",
    )
    assert_same_rows(with_busy_period(input_df, ["device_id"]), expected)


def test_runs_are_merged_across_blocks(rows, timelines):
    expected = []
    for device, timeline in timelines.items():
        groups = [
            list(run)
            for _, run in groupby(timeline, key=lambda row: row[2] or object())
        ]
        next_starts = [run[0][1] for run in groups[1:]] + [None]
        expected += [
            (device, run[0][1], run[-1][1], next_ts, len(run))
            for run, next_ts in zip(groups, next_starts)
        ]
    df = runs(
        rows,
        ["device_id"],
        ["level"],
        lambda previous, current: previous.level == current.level,
    )
    assert_same_rows(
        df.select(
            "device_id", "first.timestamp", "last.timestamp", "next.timestamp", "size"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "inclusive, backwards", [(True, False), (False, False), (True, True)]
)
def test_running_totals_accumulate_across_blocks(rows, timelines, inclusive, backwards):
    expected = []
    for timeline in timelines.values():
        timeline = timeline[::-1] if backwards else timeline
        levels = [level or 0 for _, _, level in timeline]
        expected += [
            (*row, sum(levels[: index + inclusive]) or None)
            for index, row in enumerate(timeline)
        ]
    totals_df = with_running_aggregate(
        rows,
        "total",
        F.sum,
        F.col("level"),
        ["device_id"],
        inclusive=inclusive,
        backwards=backwards,
    )
    assert_same_rows(totals_df, expected)


def test_asof_join_matches_latest_observation_within_max_age(spark, any_block_width):
    rng = random.Random(4)
    max_age = timedelta(seconds=100)

    def generate_rows(count):
        times = [at(seconds=10 * step) for step in range(300)] + [None] * 10
        return [
            (rng.choice(["hot"] * 4 + ["a", None]), rng.choice(times), rng.randrange(9))
            for _ in range(count)
        ]

    def get_latest_observation(device, ts):
        candidates = [
            (obs_ts, level)
            for obs_device, obs_ts, level in observations
            if None not in (device, ts, obs_ts)
            and obs_device == device
            and ts - max_age <= obs_ts <= ts
        ]
        return max(candidates, default=(None, None))

    left_rows = generate_rows(300) * 2
    observations = generate_rows(90)
    input_dfs = [
        spark.createDataFrame(input_rows, SCHEMA)
        for input_rows in (left_rows, observations)
    ]
    result_df = asof_join(*input_dfs, F.col("level"), max_age, F.max)
    assert_same_rows(
        result_df, [(*row, *get_latest_observation(*row[:2])) for row in left_rows]
    )


@pytest.mark.parametrize(
    "task_rows", [10_000, 200, 1], ids=["none-crowded", "one-crowded", "all-crowded"]
)
def test_fill_positions_handles_invalid_and_duplicate_records_without_broadcast(
    spark, any_block_width, task_rows
):
    def make_df(feed, rows, *columns):
        return records(spark, feed, [dict(zip(columns, row)) for row in rows]).select(
            *columns
        )

    readings = [(None, at(14), "[9,9]"), (None, None, None)]
    expected = []
    no_match = (None, None, None)
    for device, copies in {"hot": 20, "twice": 2, "": 1}.items():
        track = [
            (at(14), "[2,1]"),
            (at(14), "[1,2]"),
            (at(15), "[99,0]"),
            (at(15.5), None),
            (None, "[3,3]"),
        ]
        readings += [(device, *reading) for reading in track] * copies
        expected += [
            ("same id", device, ts, 1.0, 2.0, at(14)) for ts in (at(14), at(15), at(16))
        ] * copies
        expected += [
            (None, device, ts, *no_match)
            for ts in (at(14, micros=-1), at(16, micros=1), None)
        ] * copies
    expected += [
        ("a", None, at(14), *no_match),
        ("b", "HOT", at(14), *no_match),
        *[(None, None, None, *no_match)] * 2,
    ]

    gps_df = make_df(GPS, expected, "id", "device_id", "timestamp")
    vehicles_df = make_df(VEHICLE, readings, "device_id", "timestamp", "location")
    with default_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", TASK_ROWS_SETTING: task_rows},
    ):
        assert_same_rows(fill_positions(gps_df, vehicles_df), expected)


def test_fill_gps_positions_handles_empty_tables_without_broadcast(
    spark, empty, as_if_large
):
    assert_matches_definition(spark, fill_gps_positions, empty)


@pytest.mark.parametrize("task_rows", [10_000, 1])
def test_visits_span_blocks_unless_split_by_geofence_exit_or_long_gap(
    spark, any_block_width, task_rows
):
    inside, outside = "[0.005,0.005]", "[1,1]"
    tracks = {
        "stays": [(minute, inside) for minute in (1, 14, 14, 15, 30, 44, 59)],
        "leaves before the edge": [(13, inside), (14, outside), (16, inside)],
        "leaves after the edge": [(14, inside), (15, outside), (16, inside)],
        "falls silent": [(0, inside), (15.01, inside)],
        "": [(14, inside), (14, outside), (15, None), (15.5, ""), (16, inside)],
        None: [(1, inside)],
    }
    readings = [
        {"device_id": device, "timestamp": at(minute), "location": location}
        for device, track in tracks.items()
        for minute, location in track
    ]
    vehicles_df = records(
        spark, VEHICLE, [*readings, {"device_id": "stays", "location": outside}, {}]
    )
    square = [(0.0, 0.0), (0.0, 0.01), (0.01, 0.01), (0.01, 0.0)]
    geofences_df = spark.createDataFrame(
        [(fence, None, None, None, square) for fence in (1, 2)], GEOFENCE_SCHEMA
    )
    with default_settings(spark, {TASK_ROWS_SETTING: task_rows}):
        result_df = find_visits(track_points(vehicles_df), geofences_df)

    visits = [
        ("stays", 1, 59, 6),
        ("", 14, 16, 2),
        ("falls silent", 0, 0, 1),
        ("falls silent", 15.01, 15.01, 1),
    ]
    visits += [("leaves before the edge", minute, minute, 1) for minute in (13, 16)]
    visits += [("leaves after the edge", minute, minute, 1) for minute in (14, 16)]
    expected = [
        (fence, device, at(start), at(end), size)
        for fence in (1, 2)
        for device, start, end, size in visits
    ]
    assert_same_rows(result_df, expected)


def test_trip_summaries_are_independent_of_block_width(spark, awkward, any_block_width):
    assert_matches_definition(spark, trip_summaries, awkward)


@pytest.mark.parametrize("task_rows", [10_000, 5])
def test_exact_percentiles_match_numpy_quantiles(spark, task_rows):
    rng = random.Random(5)
    groups = {
        "spread": [rng.choice([-1, 1]) * rng.lognormvariate(0, 8) for _ in range(2001)],
        "narrow": [1000 + rng.random() for _ in range(500)],
        "repeats": [float(rng.randrange(3)) for _ in range(100)],
        "pair": [1.0, 1e9],
        "single": [0.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("nothing", None)]
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.85, "greatest": 1.0}
    with default_settings(spark, {TASK_ROWS_SETTING: task_rows}):
        df = exact_percentiles(
            spark.createDataFrame(rows, "name string, value double"),
            ["name"],
            "value",
            quantiles,
        )
    expected = [
        (name, *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(df, expected)
