"""Tests comparing proximity joins, clustering and polyline simplification with brute-force implementations."""

import math
import random
from datetime import timedelta
from itertools import groupby

import pytest

from kerbflow.operators import polylines
from kerbflow.operators.components import with_cluster
from kerbflow.operators.proximity import ProximityThreshold, knn_join, proximity_join
from kerbflow.plans.journeys import SHAPE_TOLERANCE_DEGREES, simplify_tracks
from kerbflow.session import default_settings
from tests.support import (
    assert_same_rows,
    at,
    brute_force_components,
    collect_components,
    great_circle_metres,
    query_rows,
)

REACH = ProximityThreshold(metres=200, time=timedelta(seconds=60))
POINT_SCHEMA = "name int, timestamp timestamp, lat double, lon double"
TRACK_SCHEMA = "device_id string, trip_start timestamp, timestamp timestamp, lat double, lon double"


@pytest.fixture(scope="module")
def points():
    """Return random points in the city, across the antimeridian and equator, and at both poles, plus co-located points."""
    rng = random.Random(6)

    def generate_points(lat, lon, lon_spread, count):
        return [
            (
                at(seconds=20 * rng.randrange(20)),
                max(-90.0, min(90.0, lat + rng.uniform(-0.005, 0.005))),
                (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    regions = [
        (15.5, 107.8, 0.005),
        (0, 180, 0.005),
        (80, -30, 0.03),
        (89.997, 0, 180),
        (-89.997, 0, 180),
    ]
    rows = [row for region in regions for row in generate_points(*region, 80)] + [
        (at(), 0.0, 180.0),
        (at(), 0.0, -180.0),
    ] * 15
    return [(point_id, *row) for point_id, row in enumerate(rows)]


def brute_force_pairs(points):
    return [
        (probe, target)
        for probe in points
        for target in points
        if abs(probe[1] - target[1]) <= REACH.time
        and great_circle_metres(*probe[2:], *target[2:]) <= REACH.metres
    ]


@pytest.mark.parametrize("look_back, crowd", [(True, 1000), (True, 3), (False, 3)])
@pytest.mark.parametrize("dense", [0, 10_000], ids=["fine-boxes", "coarse-boxes"])
def test_proximity_join_returns_each_pair_within_threshold_once(
    spark, points, look_back, crowd, dense
):
    df = spark.createDataFrame(points, POINT_SCHEMA)
    result_df = proximity_join(df, df, REACH, look_back, crowd, dense=dense).select(
        "probe.name", "target.name"
    )
    expected = [
        (probe[0], target[0])
        for probe, target in brute_force_pairs(points)
        if look_back or target[1] >= probe[1]
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("crowd", [1000, 3])
def test_proximity_join_pairs_only_rows_with_different_owners(spark, points, crowd):
    owners = ["hot", "hot", "warm", "hot", "warm", "a", "hot", None, "b"] * len(points)
    df = spark.createDataFrame(
        [(*point, owners[point[0]]) for point in points],
        f"{POINT_SCHEMA}, owner string",
    )
    result_df = proximity_join(df, df, REACH, crowd=crowd, differing="owner").select(
        "probe.name", "target.name"
    )
    pairs = [(probe[0], target[0]) for probe, target in brute_force_pairs(points)]
    assert_same_rows(
        result_df,
        [
            pair
            for pair in pairs
            if len({owners[point_id] for point_id in pair} - {None}) == 2
        ],
    )


def test_knn_join_matches_brute_force_with_small_initial_search_radius(spark, points):
    rng = random.Random(14)
    dense_points = [
        (at(seconds=rng.randrange(60)), rng.gauss(15.5, 3e-5), rng.gauss(107.8, 3e-5))
        for _ in range(60_000)
    ]
    targets = points + [
        (-point_id, *point) for point_id, point in enumerate(dense_points, start=1)
    ]
    probes = points[:30] + targets[-3:] + [(999, at(), 15.5005, 107.8)]

    expected = []
    for probe_id, time, *coords in probes:
        candidates = [
            (great_circle_metres(*coords, *row[2:]), row[0])
            for row in targets
            if abs(row[1] - time) <= REACH.time
        ]
        ranked = sorted(
            (round(metres), target_id)
            for metres, target_id in candidates
            if metres <= REACH.metres
        )
        expected += [
            (probe_id, rank, *match) for rank, match in enumerate(ranked[:2], start=1)
        ]
    input_dfs = [
        spark.createDataFrame(rows, POINT_SCHEMA) for rows in (probes, targets)
    ]
    result_df = knn_join(*input_dfs, REACH, 2, ["name"])
    assert_same_rows(
        result_df.select("probe.name", "nearness", "metres", "target.name"), expected
    )


@pytest.mark.parametrize("scouts", [100, 1])
def test_clusters_match_connected_components_of_proximity_graph(spark, points, scouts):
    clustered_df = with_cluster(
        spark.createDataFrame(points, POINT_SCHEMA), REACH, scouts=scouts
    )
    edges = [(probe[0], target[0]) for probe, target in brute_force_pairs(points)]
    assert collect_components(clustered_df, "name") == brute_force_components(edges)


def douglas_peucker(trip, tolerance=SHAPE_TOLERANCE_DEGREES):
    """Simplify a trip with the standard Douglas-Peucker algorithm. Each row must end in (lat, lon)."""

    def distance_to_segment(point, start, end):
        point, start, end = (complex(*row[-2:]) for row in (point, start, end))
        fraction = (
            0
            if start == end
            else min(1, max(0, ((point - start) / (end - start)).real))
        )
        return abs(point - start - fraction * (end - start))

    retained_indices = {0, len(trip) - 1}
    segments = [(0, len(trip) - 1)]
    while segments:
        first, last = segments.pop()
        distances = {
            index: distance_to_segment(trip[index], trip[first], trip[last])
            for index in range(first + 1, last)
        }
        if max(distances.values(), default=0) > tolerance:
            farthest = max(distances, key=distances.get)
            retained_indices.add(farthest)
            segments += [(first, farthest), (farthest, last)]
    return [trip[index] for index in retained_indices]


@pytest.mark.parametrize("task_points", [10_000, 150])
def test_chunked_simplification_matches_in_memory_douglas_peucker(
    spark, monkeypatch, task_points
):
    rng = random.Random(8)
    noisy_curve = [
        (15.5 + math.sin(step / 40) / 50 + rng.gauss(0, 3e-4), 107.8 + step / 1e4)
        for step in range(700)
    ]
    shapes = {
        "wander": noisy_curve,
        "loop with tied outliers": noisy_curve[:80]
        + [(0.0, 0.0)]
        + noisy_curve[80:160]
        + [(0.0, 0.0)] * 2
        + noisy_curve[:1],
        "straight": [(15.5 + step / 1e4, 107.8) for step in range(300)],
        "corner": [
            (15.5 + min(step, 200) / 1e4, 107.8 + max(step - 200, 0) / 1e4)
            for step in range(400)
        ],
        "pair": noisy_curve[:2],
        "single": noisy_curve[:1],
    }
    trips = [
        [(name, at(), at(step), *point) for step, point in enumerate(shape)]
        for name, shape in shapes.items()
    ]
    df = spark.createDataFrame([row for trip in trips for row in trip], TRACK_SCHEMA)

    monkeypatch.setattr(polylines, "_ROWS_PER_CHUNK", 50)
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "32"}
    ):
        result_df = polylines.simplify(df, SHAPE_TOLERANCE_DEGREES, task_points)
        assert_same_rows(
            result_df, [row for trip in trips for row in douglas_peucker(trip)]
        )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_simplify_tracks_matches_douglas_peucker(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points_sql = "-- uses: track_points\nSELECT device_id, timestamp, trip_start, lat, lon FROM track_points"
    track_points = query_rows(points_sql, data_dir)
    trips = [
        list(trip)
        for _, trip in groupby(sorted(track_points), key=lambda row: (row[0], row[2]))
    ]
    assert_same_rows(
        simplify_tracks(spark, data_dir),
        [row for trip in trips for row in douglas_peucker(trip)],
    )
