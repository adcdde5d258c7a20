"""Douglas-Peucker simplification of trips of any length.

Splitting a segment at its farthest point yields two independent subproblems. Segments too large for
one task are therefore split iteratively with Spark aggregations, and only segments of bounded size
are simplified in memory. The result matches the standard recursive algorithm on the whole trip.

Each aggregation evaluates many levels of splits speculatively. Splits are estimated from an approximate
convex hull of each time block, and only those downstream of a wrong estimate need another iteration.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from kerbflow.functions.clock import time_bucket
from kerbflow.functions.expressions import clamp
from kerbflow.operators.lookups import lookup_join
from kerbflow.sizing import block_width, task_rows
from kerbflow.storage.scratch import materialize

_TRIP_KEYS = ["device_id", "trip_start"]
_POINT_COLUMNS = ["timestamp", "lat", "lon"]
_FLAG_COLUMNS = ["is_measured", "is_bent"]
_ROWS_PER_CHUNK = 100_000
_HULL_DIRECTIONS = 16


def simplify(
    points: DataFrame, tolerance: float, max_points: int | None = None
) -> DataFrame:
    """Simplify each trip, returning the points that preserve its shape to within `tolerance` degrees.

    `points` must have `device_id`, `trip_start`, `timestamp` (unique per trip), `lat` and `lon`, and is scanned
    several times. No task loads a segment with more than `max_points` points (default: `task_rows`).
    """
    max_points = max_points or task_rows(points.sparkSession)
    point = F.struct(*_POINT_COLUMNS)
    long_trip_keys = (
        points.groupBy(*_TRIP_KEYS)
        .count()
        .where(F.col("count") > max_points)
        .select(*_TRIP_KEYS)
    )
    long_trips = materialize(long_trip_keys, "long-trips")
    segmented = points.withColumn("segment_start", F.col("trip_start"))
    if not long_trips.isEmpty():
        long_trip_points = materialize(
            lookup_join(points, long_trips, _TRIP_KEYS, "left_semi"), "long-trip-points"
        )
        root_segments = long_trip_points.groupBy(*_TRIP_KEYS).agg(
            F.min(point).alias("start"), F.max(point).alias("end")
        )
        segment_points = _split_until_small(
            long_trip_points, root_segments, tolerance, max_points
        )
        segmented = lookup_join(
            segmented, long_trips, _TRIP_KEYS, "left_anti"
        ).unionByName(segment_points)

    segment_keys = [*_TRIP_KEYS, "segment_start"]
    ordered = segmented.repartition(*segment_keys).sortWithinPartitions(
        *segment_keys, "timestamp"
    )
    flagged = ordered.select(
        *_TRIP_KEYS,
        *_POINT_COLUMNS,
        (F.col("timestamp") == F.col("segment_start")).alias("opens"),
    )
    simplified = flagged.mapInArrow(
        partial(_simplify_partition, tolerance=tolerance), flagged.schema
    )

    # Deduplicate endpoints shared by adjacent segments, keeping the copy from the earlier segment.
    return simplified.where(
        ~F.col("opens") | (F.col("timestamp") == F.col("trip_start"))
    ).drop("opens")


def _split_until_small(
    points: DataFrame, segments: DataFrame, tolerance: float, max_points: int
) -> DataFrame:
    """Split oversized segments and return the remaining candidate points, endpoints included, with `segment_start`."""
    schema = segments.withColumns(
        dict.fromkeys(_FLAG_COLUMNS, F.lit(False))
    ).schema.toNullable()

    def plan_trip_splits(measured: pa.Table, hull: pa.Table) -> pa.Table:
        return _plan_splits(measured, hull, tolerance, max_points).cast(
            to_arrow_schema(schema)
        )

    hulls = materialize(_approximate_hulls(points), "outlines").groupBy(*_TRIP_KEYS)
    measured = materialize(_measure_segments(points, segments), "segments")
    while True:
        planned = materialize(
            measured.groupBy(*_TRIP_KEYS)
            .cogroup(hulls)
            .applyInArrow(plan_trip_splits, schema),
            "segments",
        )
        unmeasured = planned.where(~F.col("is_measured"))
        if unmeasured.isEmpty():
            break
        measured = materialize(
            measured.unionByName(_measure_segments(points, unmeasured)), "segments"
        )

    segment_start = F.col("start.timestamp").alias("segment_start")
    interior = _join_points_to_segments(points, planned.where("is_bent")).where(
        F.col("timestamp") < F.col("end.timestamp")
    )
    endpoints = planned.select(
        *_TRIP_KEYS, segment_start, F.inline(F.array("start", "end"))
    )
    return interior.select(*_TRIP_KEYS, segment_start, *_POINT_COLUMNS).unionByName(
        endpoints
    )


def _approximate_hulls(points: DataFrame) -> DataFrame:
    """Return the extreme `point` per trip, time block and direction, with its share of the row count in `stands_for`."""
    angles = [2 * math.pi * i / _HULL_DIRECTIONS for i in range(_HULL_DIRECTIONS)]
    projections = [
        F.col("lat") * math.cos(angle) + F.col("lon") * math.sin(angle)
        for angle in angles
    ]
    extremes = [
        F.max_by(F.struct(*_POINT_COLUMNS), F.struct(proj, -F.unix_micros("timestamp")))
        for proj in projections
    ]
    blocks = points.groupBy(
        *_TRIP_KEYS, time_bucket("timestamp", block_width(points.sparkSession))
    ).agg(
        F.array(*extremes).alias("outline"),
        (F.count("*") / _HULL_DIRECTIONS).alias("stands_for"),
    )
    return blocks.select(*_TRIP_KEYS, F.explode("outline").alias("point"), "stands_for")


def _plan_splits(
    measured: pa.Table, hull: pa.Table, tolerance: float, max_points: int
) -> pa.Table:
    """Plan one trip's splits, using exact measurements where available and hull-based estimates otherwise.

    Returns the segments that still need measuring, and the measured ones that need no further split.
    """
    farthest = measured["farthest"].combine_chunks()
    columns = [
        measured["start"],
        measured["end"],
        pa.chunked_array([farthest.field("point")]),
        hull["point"],
    ]
    all_points = pa.concat_arrays([column.combine_chunks() for column in columns])
    _, unique_idx, inverse_idx = np.unique(
        all_points.field("timestamp").to_numpy(), return_index=True, return_inverse=True
    )
    vertices = all_points.take(unique_idx)
    lat = vertices.field("lat").to_numpy()
    lon = vertices.field("lon").to_numpy()
    starts, ends, splits, hull_idx = np.split(
        inverse_idx, len(measured) * np.arange(1, 4)
    )
    stats = zip(
        splits, farthest.field("distance").to_numpy(), measured["size"].to_numpy()
    )
    stats_by_segment = dict(zip(zip(starts, ends), stats))
    cumulative_counts = np.cumsum(
        np.bincount(hull_idx, hull["stands_for"].to_numpy(), len(vertices))
    )

    def estimate_split(start: int, end: int) -> tuple[int, float, float]:
        distances = _distances(lat, lon, np.arange(start, end), start, end)
        return (
            start + distances.argmax(),
            distances.max(),
            cumulative_counts[end] - cumulative_counts[start],
        )

    planned, pending = [], [(0, len(vertices) - 1)]
    while pending:
        start, end = segment = pending.pop()
        split, distance, size = stats_by_segment.get(segment) or estimate_split(
            start, end
        )
        if must_split := distance > tolerance and size > max_points:
            pending += [(start, split), (split, end)]
        if segment not in stats_by_segment or not must_split:
            planned.append(
                (start, end, segment in stats_by_segment, distance > tolerance)
            )

    starts, ends, *flags = map(np.array, zip(*planned))
    keys = measured.select(_TRIP_KEYS).take(np.zeros(len(planned), int)).columns
    return pa.table(
        [*keys, vertices.take(starts), vertices.take(ends), *flags],
        [*_TRIP_KEYS, "start", "end", *_FLAG_COLUMNS],
    )


def _measure_segments(points: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute each segment's `size` and `farthest` point, breaking ties by earliest timestamp."""
    candidate = F.struct(
        _distance_to_segment(F.col("start"), F.col("end")).alias("distance"),
        (-F.unix_micros("timestamp")).alias("earliness"),
        F.struct(*_POINT_COLUMNS).alias("point"),
    )
    by_segment = _join_points_to_segments(points, segments).groupBy(
        *_TRIP_KEYS, "start", "end"
    )
    return by_segment.agg(
        F.count("*").alias("size"), F.max(candidate).alias("farthest")
    )


def _join_points_to_segments(points: DataFrame, segments: DataFrame) -> DataFrame:
    """Range join points to their trip's segments on (`start`, `end`], using time blocks as an equi-join key."""
    width = block_width(points.sparkSession)
    blocks = F.sequence(
        time_bucket("start.timestamp", width), time_bucket("end.timestamp", width)
    )
    in_segment = (F.col("timestamp") > F.col("start.timestamp")) & (
        F.col("timestamp") <= F.col("end.timestamp")
    )
    bucketed = points.withColumn("block", time_bucket("timestamp", width))
    return bucketed.join(
        segments.withColumn("block", F.explode(blocks)), [*_TRIP_KEYS, "block"]
    ).where(in_segment)


def _distance_to_segment(start: Column, end: Column) -> Column:
    """Return the point-to-segment distance. Rounding must match `_distances` exactly so ties break the same way."""
    dlat = F.col("lat") - start["lat"]
    dlon = F.col("lon") - start["lon"]
    span_lat = end["lat"] - start["lat"]
    span_lon = end["lon"] - start["lon"]
    fraction = F.try_divide(
        dlat * span_lat + dlon * span_lon, span_lat * span_lat + span_lon * span_lon
    )
    fraction = clamp(fraction, 0.0, 1.0)
    residual_lat = dlat - fraction * span_lat
    residual_lon = dlon - fraction * span_lon
    return F.sqrt(residual_lat * residual_lat + residual_lon * residual_lon)


def _distances(
    lat: np.ndarray,
    lon: np.ndarray,
    indices: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> np.ndarray:
    dlat = lat[indices] - lat[start]
    dlon = lon[indices] - lon[start]
    span_lat = lat[end] - lat[start]
    span_lon = lon[end] - lon[start]
    length_sq = span_lat * span_lat + span_lon * span_lon
    fraction = np.divide(
        dlat * span_lat + dlon * span_lon,
        length_sq,
        out=np.zeros(len(indices)),
        where=length_sq > 0,
    )
    fraction = fraction.clip(0.0, 1.0)
    residual_lat = dlat - fraction * span_lat
    residual_lon = dlon - fraction * span_lon
    return np.sqrt(residual_lat * residual_lat + residual_lon * residual_lon)


def _simplify_partition(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    for chunk in _rebatch_by_segment(batches):
        lat, lon, opens = (chunk[name].to_numpy() for name in ("lat", "lon", "opens"))
        yield from chunk.filter(
            _douglas_peucker_mask(lat, lon, opens, tolerance)
        ).to_batches()


def _rebatch_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into chunks aligned to segment boundaries."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch["opens"].to_numpy(zero_copy_only=False))
        if len(starts) and sum(map(len, buffer)) >= _ROWS_PER_CHUNK:
            yield pa.Table.from_batches([*buffer, batch[: starts[-1]]])
            buffer = [batch[starts[-1] :]]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _douglas_peucker_mask(
    lat: np.ndarray, lon: np.ndarray, opens: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep in concatenated segments, vectorized over each recursion level."""
    keep_mask = opens | np.roll(opens, -1)
    starts = np.flatnonzero(opens)
    ends = np.flatnonzero(np.roll(opens, -1))
    while (has_interior := ends - starts > 1).any():
        starts = starts[has_interior]
        ends = ends[has_interior]
        sizes = ends - starts - 1
        offsets = np.cumsum(sizes) - sizes
        interior = np.arange(sizes.sum()) + np.repeat(starts + 1 - offsets, sizes)
        distance = _distances(
            lat, lon, interior, np.repeat(starts, sizes), np.repeat(ends, sizes)
        )
        max_distance = np.maximum.reduceat(distance, offsets)
        farthest = np.minimum.reduceat(
            np.where(distance == np.repeat(max_distance, sizes), interior, len(lat)),
            offsets,
        )
        to_split = max_distance > tolerance
        keep_mask[farthest[to_split]] = True
        starts = np.concatenate([starts[to_split], farthest[to_split]])
        ends = np.concatenate([farthest[to_split], ends[to_split]])
    return keep_mask
