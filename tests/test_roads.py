"""Tests for road network inference and map matching on synthetic streets and stored tracks."""

import math
import random
from itertools import groupby, pairwise

import numpy as np
import pytest

from kerbflow.functions.geo import METRES_PER_DEGREE
from kerbflow.models import road_graph, roads
from tests.support import at, to_pandas, query_rows

POINT_SCHEMA = "device_id string, timestamp timestamp, lat double, lon double"
BLOCK_DEGREES = 0.01


def test_inferred_roads_match_street_position_and_direction(spark, root):
    rng, points = random.Random(13), []
    for device in range(24):
        for step in range(20):
            along_track = 0.0023 * step + 0.0001 * device
            cross_track = rng.gauss(0, 5e-5)
            position = (
                (15.5 + along_track, 107.82 + cross_track)
                if device % 2
                else (15.52 + cross_track, 107.8 + along_track)
            )
            points.append((str(device), at(seconds=40 * step), *position))
    points += [("alone", at(step), 15.6, 107.7 + 0.002 * step) for step in range(9)]
    matched = to_pandas(
        roads.build_road_network(spark.createDataFrame(points, POINT_SCHEMA), root)
    )

    assert (matched.road_id.isna() == (matched.device_id == "alone")).all()
    assert matched.device_id.nunique() == 25
    for device, route in (
        matched.dropna().sort_values("entered_at").groupby("device_id")
    ):
        along_track, cross_track, centreline = (
            ("lat", "lon", 107.82) if int(device) % 2 else ("lon", "lat", 15.52)
        )
        assert (route[f"to_{along_track}"] > route[f"from_{along_track}"]).all()
        assert (route[f"to_{cross_track}"] - centreline).abs().max() < 0.001
        assert all(
            prev.to_node == curr.from_node
            for prev, curr in pairwise(route.itertuples())
        )
        assert route.metres.sum() == pytest.approx(4770, rel=0.1)


def test_turning_trips_are_matched_to_traversed_junctions(spark, root):
    """Use a 3x3 street grid that spans a corner between routing tiles."""
    rng = random.Random(15)
    origin = np.array([15.4907, 107.7904])
    points, routes = [], {}
    for device in map(str, range(150)):
        row, column = rng.randrange(3), rng.randrange(3)
        entry_direction, exit_direction = rng.choice([1, -1]), rng.choice([1, -1])
        route = [
            (row, east)
            for east in range(1 - 2 * entry_direction, column, entry_direction)
        ]
        route += [
            (north, column)
            for north in range(row, 1 + 3 * exit_direction, exit_direction)
        ]
        routes[device] = route[1:-1]
        for step, blocks in enumerate(
            np.arange(rng.uniform(0, 0.3), len(route) - 1, 0.35)
        ):
            grid_position = np.array(
                [np.interp(blocks, range(len(route)), axis) for axis in zip(*route)]
            )
            position = origin + BLOCK_DEGREES * grid_position
            error = 0.05 if rng.random() < 0.005 else rng.gauss(0, 1e-4)
            points.append(
                (
                    device,
                    at(seconds=45 * step),
                    float(position[0] + error),
                    rng.gauss(float(position[1]), 1e-4),
                )
            )
    matched = to_pandas(
        roads.build_road_network(spark.createDataFrame(points, POINT_SCHEMA), root)
    )

    num_correct = 0
    for device, traversals in matched.sort_values("entered_at").groupby("device_id"):
        junctions = (
            traversals[["to_lat", "to_lon"]].to_numpy()[:-1] - origin
        ) / BLOCK_DEGREES
        num_correct += len(junctions) == len(routes[device]) and np.allclose(
            junctions, routes[device], atol=0.06
        )
    assert num_correct >= 0.95 * len(routes)


def test_ring_without_junctions_is_single_road(spark, root):
    points = [
        (
            str(device),
            at(seconds=30 * step),
            15.55 + 0.02 * math.sin(angle),
            107.75 + 0.02 * math.cos(angle),
        )
        for device in range(6)
        for step, angle in enumerate(np.arange(device, device + 7, 0.1))
    ]
    roads.build_road_network(spark.createDataFrame(points, POINT_SCHEMA), root)
    [ring] = spark.read.parquet(f"{root}/roads").collect()
    assert ring.shape[0] == ring.shape[-1]
    assert ring.road_metres == pytest.approx(13_720, rel=0.02)


def make_northbound_points(device, lon, steps=range(12)):
    return [
        (device, at(seconds=40 * step), 15.5 + 0.0023 * step, lon) for step in steps
    ]


def test_keeps_low_traffic_streets_near_busy_street_and_ignores_position_jumps(
    spark, root
):
    streets = {"busy": (107.80, 3000), "quiet": (107.83, 5), "lone": (107.86, 1)}
    lon_by_device = {
        f"{name}{i}": lon
        for name, (lon, num_devices) in streets.items()
        for i in range(num_devices)
    }
    points = [
        row
        for device, lon in lon_by_device.items()
        for row in make_northbound_points(device, lon)
    ]
    points += make_northbound_points(
        "shared", 107.80, range(0, 12, 2)
    ) + make_northbound_points("shared", 107.83, range(1, 12, 2))
    matched = to_pandas(
        roads.build_road_network(
            spark.createDataFrame(points, POINT_SCHEMA), root, min_devices=1
        )
    )

    assert set(matched[matched.road_id.isna()].device_id) == {"shared"}
    actual = (
        matched.dropna().round(3).groupby(["from_lon", "to_lon"]).device_id.nunique()
    )
    assert actual.to_dict() == {
        (lon, lon): num_devices for lon, num_devices in streets.values()
    }


def test_trips_retain_unmatched_sections(spark, root):
    points = [
        row
        for device in "ab"
        for row in make_northbound_points(device, 107.8, [*range(8), *range(24, 32)])
    ]
    points += make_northbound_points("farther", 107.8, range(24, 40))
    matched = to_pandas(
        roads.build_road_network(spark.createDataFrame(points, POINT_SCHEMA), root)
    )
    trips = matched.sort_values("entered_at").groupby("device_id")
    match_runs = trips.road_id.agg(
        lambda ids: [has_road for has_road, _ in groupby(ids.notna())]
    )
    assert match_runs.tolist() == [[True, False, True]] * 2 + [[True, False]]
    assert trips.metres.sum().tolist() == pytest.approx([7930, 7930, 3840], rel=0.07)


@pytest.mark.parametrize(
    "lat, heading",
    [(15.5249, 1j), (15.5249, 1), (60.0249, 1)],
    ids=["north", "east", "subpolar"],
)
def test_routes_long_step_from_tile_edge_when_path_overshoots_destination(
    spark, lat, heading
):
    """Nodes are complex numbers: metres east (real) and north (imaginary) of the start."""
    nodes = [
        heading * metres
        for metres in (0, 900, 1800, 2700, 3500, 3000 + 200j, 2400 + 200j)
    ]

    def make_step(from_id, to_id, is_evidence):
        offset = nodes[from_id] / METRES_PER_DEGREE
        position = lat + offset.imag, 107.8249 + offset.real / math.cos(
            math.radians(lat)
        )
        return (
            from_id,
            to_id,
            *position,
            float(abs(nodes[to_id] - nodes[from_id])),
            1,
            is_evidence,
        )

    segments = list(pairwise(range(len(nodes))))
    schema = "from_id long, to_id long, lat double, lon double, metres double, traversals long, is_evidence boolean"
    steps = spark.createDataFrame(
        [*(make_step(*segment, True) for segment in segments), make_step(0, 6, False)],
        schema,
    )
    route = road_graph.route_steps(steps).where("from_id = 0 AND to_id = 6")
    assert sorted(route.select(*road_graph.SEGMENT_KEYS).collect()) == segments


@pytest.mark.parametrize("tables", ["large_sample", "awkward"])
def test_every_stored_trip_is_matched_or_marked_unmatched(
    spark, request, tables, monkeypatch
):
    def route_with_tile_size_check(steps):
        max_tile_rows = (
            road_graph.assign_steps_to_tiles(steps)
            .groupBy(*road_graph.TILE_KEYS)
            .count()
            .groupBy()
            .max("count")
            .first()[0]
        )
        assert tables == "awkward" or max_tile_rows < steps.count() / 4
        return road_graph.route_steps(steps)

    monkeypatch.setattr(roads, "route_steps", route_with_tile_size_check)
    data_dir = request.getfixturevalue(tables)
    trips = query_rows(
        "-- uses: trips\nSELECT device_id, start_time, distance_km FROM trips", data_dir
    )
    matched = to_pandas(roads.infer_road_network(spark, data_dir)).sort_values(
        "entered_at"
    )
    assert set(zip(matched.device_id, matched.trip_start)) == {
        trip[:2] for trip in trips
    }
    if tables == "large_sample":
        by_trip = matched.dropna(subset="road_id").groupby(["device_id", "trip_start"])
        road_km = (by_trip.metres.sum() / 1000).to_dict()
        distance_ratios = [
            road_km.get(trip[:2], 0) / trip[2] for trip in trips if trip[2] > 2
        ]
        assert np.median(distance_ratios) == pytest.approx(1, abs=0.1)
        prev_to_node = by_trip.to_node.shift().dropna()
        assert (prev_to_node == matched.from_node[prev_to_node.index]).mean() > 0.95
