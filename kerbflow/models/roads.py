"""Infer a directed road graph from GPS tracks and map-match trips to it.

1. Two consecutive legs with a steady heading are assumed to follow the road. Nodes are placed at the density
   peaks of these legs, which lie on roads and especially at intersections.
2. Each trip is converted to the sequence of nodes it passed near, with a step between consecutive nodes.
3. The distinct steps are reduced to roads between junctions, and each step is routed over those roads.
4. Replacing each step with its path turns a trip into a connected sequence of roads. A step with no path
   is retained as an unmatched section.

Only stages 1, 2 and 4 scale with traffic volume, and they use aggregations, lookups and time-bucketed windows.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import VEHICLE
from kerbflow.functions.clock import seconds_between, interpolate_time
from kerbflow.functions.expressions import clamp, evaluate_once, all_not_null
from kerbflow.functions.geo import CELL_COLUMNS, distance_km, grid_cell, offset_metres
from kerbflow.models.road_graph import (
    MAX_SEGMENT_METRES,
    MAX_STEP_METRES,
    SEGMENT_KEYS,
    STEP_KEYS,
    chain_segments,
    build_road_geometries,
    route_steps,
)
from kerbflow.operators.lookups import lookup_join
from kerbflow.operators.positions import explode_to_nearby_cells, track_points
from kerbflow.operators.sequences import runs, with_neighbours
from kerbflow.operators.trips import implied_kmh, with_trip_start
from kerbflow.sources.tables import read_history
from kerbflow.storage.scratch import materialize, new_scratch_path, save

MIN_DEVICES = 2

MAX_LEG_DURATION = timedelta(minutes=2)
MAX_SPEED_KMH = 150
STEADY_TURN_DEGREES = 12
STEADY_LEG_METRES = 80

NODE_SPACING_METRES = 150
PASS_RADIUS_METRES = 55
OVERHANG_METRES = 90
# Trips start and end between nodes. The gap to the first or from the last node is unmatched only above this length.
DEAD_END_METRES = 500

# Each street cell (220 m) has at most one node, placed at the densest of its overlapping patches (110 m).
_STREET_CELLS_PER_DEGREE = 500
_HALF_PATCHES_PER_DEGREE = 2000
_ADJACENT_CELLS = 1.5
_TRACING_STRIDE_METRES = 100
_SEARCH_STRIDE_METRES = 300

_TRIP_KEYS = ["device_id", "trip_start"]


def find_legs(points: DataFrame) -> DataFrame:
    """Add the `previous` point to each track point, or null if that leg exceeds the duration or speed threshold.

    `goes_on` flags whether the outgoing leg is also drivable. `next` is set only if the heading stays steady.
    """
    prev_point = F.col("previous")
    point = F.struct("timestamp", "lat", "lon")
    next_point = F.col("next")
    incoming = F.col("coming")
    outgoing = F.col("going")

    def is_drivable(earlier: Column, later: Column, leg: Column) -> Column:
        seconds = seconds_between(earlier["timestamp"], later["timestamp"])
        return (seconds <= MAX_LEG_DURATION.total_seconds()) & (
            _vector_length(leg) * 3.6 <= MAX_SPEED_KMH * seconds
        )

    has_incoming = is_drivable(prev_point, point, incoming)
    has_outgoing = is_drivable(point, next_point, outgoing)
    turn_cosine = F.try_divide(
        _dot_product(incoming, outgoing),
        _vector_length(incoming) * _vector_length(outgoing),
    )
    keeps_heading = turn_cosine >= math.cos(math.radians(STEADY_TURN_DEGREES))
    is_steady = (
        has_incoming
        & has_outgoing
        & keeps_heading
        & (
            F.least(_vector_length(incoming), _vector_length(outgoing))
            >= STEADY_LEG_METRES
        )
    )
    return (
        with_neighbours(points, ["device_id"], ["lat", "lon"])
        .withColumns(
            {
                "coming": offset_metres(prev_point, point),
                "going": offset_metres(point, next_point),
            }
        )
        .select(
            *points.columns,
            F.when(has_incoming, prev_point).alias("previous"),
            F.when(is_steady, next_point).alias("next"),
            has_outgoing.eqNullSafe(True).alias("goes_on"),
        )
    )


def find_nodes(legs: DataFrame) -> DataFrame:
    """Place a `node` at each street cell's density peak of steady legs, applying non-maximum suppression."""
    steady_points = legs.filter(F.isnotnull("next"))
    steady_legs = steady_points.select(
        "lat", "lon", F.explode(F.array("previous", "next")).alias("end")
    )
    # Round to a centimetre so floating-point summation order doesn't break ties between equally dense patches.
    centroid = [
        F.round(F.sum(axis) / F.sum("traces"), 7).alias(axis) for axis in ("lat", "lon")
    ]
    density_grid = (
        _explode_strides(
            steady_legs,
            F.struct("lat", "lon"),
            F.col("end"),
            _TRACING_STRIDE_METRES,
            phase=0.25,
        )
        .groupBy(*grid_cell(_HALF_PATCHES_PER_DEGREE, lat="spot.lat", lon="spot.lon"))
        .agg(
            F.count("*").alias("traces"),
            F.sum("spot.lat").alias("lat"),
            F.sum("spot.lon").alias("lon"),
        )
    )
    patches = (
        density_grid.withColumn(
            "corner", F.explode(F.lit([[0, 0], [0, 1], [1, 0], [1, 1]]))
        )
        .groupBy(
            F.col("cell_lat") + F.col("corner")[0],
            F.col("cell_lon") + F.col("corner")[1],
        )
        .agg(F.sum("traces").alias("traces"), *centroid)
    )
    densest = F.max(F.struct("traces", "lat", "lon"))
    peaks = materialize(
        patches.groupBy(*grid_cell(_STREET_CELLS_PER_DEGREE)).agg(
            densest.alias("peak")
        ),
        "peaks",
    )

    peak, neighbour = F.col("peak"), F.col("rival")
    neighbours = explode_to_nearby_cells(peaks, _ADJACENT_CELLS).select(
        F.struct(*CELL_COLUMNS).alias("near"), peak.alias("rival")
    )
    is_close = (F.col("near") == F.struct(*CELL_COLUMNS)) & (
        distance_km(peak, neighbour) * 1000 < NODE_SPACING_METRES
    )
    node_id = F.col("cell_lat").cast("bigint") * (
        360 * _STREET_CELLS_PER_DEGREE + 1
    ) + F.col("cell_lon")
    local_maxima = peaks.join(neighbours, is_close & (neighbour > peak), "left_anti")
    return local_maxima.select(
        *CELL_COLUMNS,
        F.struct(node_id.alias("node_id"), "peak.lat", "peak.lon").alias("node"),
    )


def find_passes(legs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per trip leg and nearby node, with the node's fields, pass `timestamp` and `is_steady` flag."""
    start = F.col("previous")
    end = F.struct("lat", "lon")
    strides = _explode_strides(
        legs.filter(start.isNotNull()), start, end, _SEARCH_STRIDE_METRES, phase=0.5
    )
    query_points = strides.select(
        "*", *grid_cell(_STREET_CELLS_PER_DEGREE, lat="spot.lat", lon="spot.lon")
    )

    leg = F.col("leg")
    to_node = F.col("to_node")
    projection = F.col("along")
    fraction = F.col("share")
    # Trips start and end between nodes, so extend the first and last legs slightly.
    overhang = F.try_divide(F.lit(OVERHANG_METRES), _vector_length(leg))
    lower_bound = F.when(
        start["timestamp"] == F.col("trip_start"), -overhang
    ).otherwise(0.0)
    upper_bound = F.when(~F.col("goes_on"), 1 + overhang).otherwise(1.0)
    node_offset = F.struct(
        *(
            (to_node[axis] - F.least(projection, upper_bound) * leg[axis]).alias(axis)
            for axis in ("north", "east")
        )
    )
    # Several strides can match the same node, so deduplicate by keeping the closest.
    is_closest = F.greatest(F.ceil(fraction * F.col("strides")), F.lit(1)) == F.col(
        "stride"
    )
    return (
        lookup_join(
            query_points,
            explode_to_nearby_cells(nodes, _ADJACENT_CELLS),
            CELL_COLUMNS,
            "inner",
        )
        .withColumn("to_node", offset_metres(start, F.col("node")))
        .withColumn(
            "along",
            evaluate_once(
                F.try_divide(_dot_product(to_node, leg), _dot_product(leg, leg))
            ),
        )
        .withColumn("share", clamp(projection, 0.0, 1.0))
        .filter(
            is_closest
            & (projection > lower_bound)
            & (_vector_length(node_offset) <= PASS_RADIUS_METRES)
        )
        .select(
            *_TRIP_KEYS,
            interpolate_time("previous.timestamp", "timestamp", fraction).alias(
                "timestamp"
            ),
            "node.*",
            F.isnotnull("next").alias("is_steady"),
        )
    )


def build_steps(passes: DataFrame, points: DataFrame) -> DataFrame:
    """Return each trip's node-to-node transitions with STEP_KEYS, start `lat` and `lon`, `metres` and timestamps.

    `is_routable` is false if the step is too long, too fast, or starts or ends at a trip endpoint instead of a node.
    """
    start = F.col("previous")
    end = F.struct("timestamp", "lat", "lon")
    trips = points.groupBy(*_TRIP_KEYS).agg(
        F.array(F.min(end), F.max(end)).alias("ends")
    )
    endpoints = trips.select(
        *_TRIP_KEYS, F.posexplode("ends").alias("phase", "end")
    ).select(*_TRIP_KEYS, "phase", "end.*")
    waypoints = passes.withColumn("phase", F.lit(0.5)).unionByName(
        endpoints, allowMissingColumns=True
    )
    linked = with_neighbours(
        waypoints,
        _TRIP_KEYS,
        ["node_id", "lat", "lon", "is_steady"],
        tiebreak=["phase", "node_id"],
    )
    steps = linked.select(
        *_TRIP_KEYS,
        start["node_id"].alias("from_id"),
        F.col("node_id").alias("to_id"),
        "previous.lat",
        "previous.lon",
        (distance_km(start, end) * 1000).alias("metres"),
        start["timestamp"].alias("from_time"),
        F.col("timestamp").alias("to_time"),
        (start["is_steady"] | F.col("is_steady")).alias("is_steady"),
        implied_kmh(start, end).alias("kmh"),
    )
    connects_nodes = all_not_null(*STEP_KEYS)
    metres = F.col("metres")
    is_routable = (
        connects_nodes & (metres <= MAX_STEP_METRES) & (F.col("kmh") <= MAX_SPEED_KMH)
    )
    filtered_steps = steps.filter(
        metres > F.when(connects_nodes, 0).otherwise(DEAD_END_METRES)
    )
    return filtered_steps.withColumn("is_routable", is_routable.eqNullSafe(True))


def compute_step_support(steps: DataFrame, min_devices: int) -> DataFrame:
    """Count `traversals` per distinct routable step and flag candidate road segments with `is_evidence`.

    The support threshold is independent of traffic on other roads. Support is the number of distinct devices.
    Single-device steps must also be steady, which excludes spurious legs between vehicles sharing a device ID.
    """
    device_count = F.col("devices")
    is_supported = (device_count >= min_devices) & (
        (device_count > 1) | F.col("is_steady")
    )
    step_stats = (
        steps.filter("is_routable")
        .groupBy(*STEP_KEYS, "lat", "lon", "metres")
        .agg(
            F.count("*").alias("traversals"),
            F.count_distinct("device_id").alias("devices"),
            F.max("is_steady").alias("is_steady"),
        )
    )
    return step_stats.withColumn(
        "is_evidence", is_supported & (F.col("metres") <= MAX_SEGMENT_METRES)
    )


def match_trips(steps: DataFrame, paths: DataFrame) -> DataFrame:
    """Map-match trips, returning one row per continuous road traversal with `entered_at`, `left_at` and `metres`.

    A step with no path produces a row with a null `road_id` and its straight-line length.
    """
    routed = paths.select(*STEP_KEYS, F.lit(True).alias("is_routable")).distinct()
    unmatched = lookup_join(steps, routed, routed.columns, "left_anti").select(
        *_TRIP_KEYS,
        F.col("from_time").alias("entered_at"),
        F.col("to_time").alias("left_at"),
        "metres",
    )
    routable = steps.filter("is_routable").select(
        *_TRIP_KEYS, *STEP_KEYS, "from_time", "to_time"
    )
    matched = lookup_join(routable, paths, STEP_KEYS, "inner").withColumns(
        {
            "timestamp": interpolate_time("from_time", "to_time", F.col("start_share")),
            "left_at": interpolate_time("from_time", "to_time", F.col("end_share")),
        }
    )

    def is_contiguous(earlier: Column, later: Column) -> Column:
        return (earlier["road_id"] == later["road_id"]) & (
            earlier["end_metre"] == later["start_metre"]
        )

    traversals = runs(
        matched,
        _TRIP_KEYS,
        ["left_at", "road_id", "start_metre", "end_metre"],
        is_contiguous,
    ).select(
        *_TRIP_KEYS,
        F.col("first.timestamp").alias("entered_at"),
        "last.left_at",
        (F.col("last.end_metre") - F.col("first.start_metre")).alias("metres"),
        "first.road_id",
    )
    return traversals.unionByName(unmatched, allowMissingColumns=True)


def build_road_network(
    points: DataFrame, root: str, min_devices: int = MIN_DEVICES
) -> DataFrame:
    """Write the `roads` and `trip_roads` tables under `root`, and return `trip_roads` joined to `roads`.

    A road requires at least `min_devices` distinct devices. `trip_roads` has one row per road traversal, plus
    a row with a null `road_id` for each unmatched section and each trip with no steps.
    """
    legs = materialize(find_legs(points), "legs")
    nodes = materialize(find_nodes(legs), "nodes")
    trip_legs = with_trip_start(legs)
    steps = materialize(build_steps(find_passes(trip_legs, nodes), trip_legs), "steps")
    paths = materialize(route_steps(compute_step_support(steps, min_devices)), "ways")
    segments = materialize(chain_segments(paths, nodes), "segments")
    traversals = materialize(
        match_trips(steps, materialize(paths.join(segments, SEGMENT_KEYS), "ways")),
        "drives",
    )

    traffic_stats = traversals.groupBy("road_id").agg(
        F.count("*").alias("traversals"),
        F.count_distinct("device_id").alias("devices"),
        F.try_divide(
            F.sum("metres") * 3.6, F.sum(seconds_between("entered_at", "left_at"))
        ).alias("mean_kmh"),
    )
    roads = save(
        build_road_geometries(segments).join(traffic_stats, "road_id"), f"{root}/roads"
    )
    trips = trip_legs.filter(F.col("timestamp") == F.col("trip_start")).select(
        *_TRIP_KEYS
    )
    unmatched = trips.join(
        traversals.select(*_TRIP_KEYS).distinct(), _TRIP_KEYS, "left_anti"
    )
    trip_roads = save(
        traversals.unionByName(unmatched, allowMissingColumns=True),
        f"{root}/trip_roads",
    )
    return lookup_join(trip_roads, roads.drop("shape"), ["road_id"])


def _dot_product(one: Column, other: Column) -> Column:
    return one["north"] * other["north"] + one["east"] * other["east"]


def _vector_length(offset: Column) -> Column:
    return F.sqrt(_dot_product(offset, offset))


def _explode_strides(
    legs: DataFrame, start: Column, end: Column, metres: float, phase: float
) -> DataFrame:
    """Explode each `leg` into equal-length strides, sampling a point (`spot`) at fraction `phase` of each `stride`."""
    fraction = (F.col("stride") - 1 + phase) / F.col("strides")
    point = F.struct(
        *(
            (start[axis] + (end[axis] - start[axis]) * fraction).alias(axis)
            for axis in ("lat", "lon")
        )
    )
    return (
        legs.withColumn("leg", offset_metres(start, end))
        .withColumn("strides", F.floor(_vector_length(F.col("leg")) / metres) + 1)
        .withColumn("stride", F.explode(F.sequence(F.lit(1), "strides")))
        .withColumn("spot", point)
    )


def infer_road_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a directed road graph from all GPS tracks and return one row per road traversal.

    Single-device roads are included so that every trip can be matched. Use `devices` to identify them.
    """
    points = track_points(read_history(spark, data_dir, VEHICLE))
    return build_road_network(
        points, new_scratch_path(spark, "road-network"), min_devices=1
    )
