"""Sessionization of tracks into trips.

A time block no wider than the inactivity gap cannot span two trips. Tracks are therefore pre-aggregated
to one row (a piece) per device and block. Only those rows need sorting, and there are just a few per hour
even for the busiest device.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.clock import seconds_between, time_bucket, is_within_gap
from kerbflow.functions.domains import MAX_SPEED_KMH
from kerbflow.functions.geo import DESTINATION, Destination, distance_km
from kerbflow.operators.positions import fixes
from kerbflow.sizing import block_width

TRIP_GAP = timedelta(minutes=15)


def implied_kmh(earlier: Column, later: Column) -> Column:
    """Return the implied speed in km/h between two (timestamp, lat, lon) structs."""
    return F.try_divide(
        distance_km(earlier, later),
        seconds_between(earlier["timestamp"], later["timestamp"]) / 3600,
    )


def summarise_trips(
    points: DataFrame, gap: timedelta = TRIP_GAP, destination: Destination = DESTINATION
) -> DataFrame:
    """Aggregate track points to one row per trip, with its endpoints, point count, distance and arrival time, if any.

    Legs with an implausible speed are caused by bad GPS fixes and are excluded from the distance.
    """

    def leg_km(earlier: Column, later: Column) -> Column:
        return F.when(
            implied_kmh(earlier, later) <= MAX_SPEED_KMH, distance_km(earlier, later)
        ).otherwise(0.0)

    point = F.struct("timestamp", "lat", "lon")
    block_window = Window.partitionBy("device_id", "block").orderBy("timestamp")
    pieces = (
        _with_block(points, gap)
        .withColumn("previous", F.lag(point).over(block_window))
        .groupBy("device_id", "block")
        .agg(
            F.min(point).alias("first"),
            F.max(point).alias("last"),
            F.count("*").alias("points"),
            F.sum(leg_km(F.col("previous"), point)).alias("km"),
            F.min(F.when(destination.reached(), F.col("timestamp"))).alias(
                "arrived_at"
            ),
        )
    )
    return _merge_pieces(
        _assign_pieces_to_trips(pieces, gap),
        points=F.sum("points"),
        distance_km=F.sum(F.col("km") + leg_km(F.col("came_from"), F.col("first"))),
        arrived_at=F.min("arrived_at"),
    )


def extract_trip_endpoints(vehicles: DataFrame, gap: timedelta = TRIP_GAP) -> DataFrame:
    """Return each trip's endpoints and duration in `seconds`, computed directly from vehicle records.

    Cheaper than `summarise_trips` because records are partially aggregated before the first shuffle.
    """
    point = F.struct("timestamp", "lat", "lon")
    latest_first = F.struct(-F.unix_micros("timestamp"), "lat", "lon")
    pieces = (
        _with_block(fixes(vehicles), gap)
        .groupBy("device_id", "block")
        .agg(F.min(point).alias("first"), F.min_by(point, latest_first).alias("last"))
    )
    return _merge_pieces(_assign_pieces_to_trips(pieces, gap)).withColumn(
        "seconds", seconds_between("start_time", "end_time")
    )


def with_trip_start(points: DataFrame, gap: timedelta = TRIP_GAP) -> DataFrame:
    """Add `trip_start` to track points. The input is scanned twice."""
    bucketed = _with_block(points, gap)
    pieces = bucketed.groupBy("device_id", "block").agg(
        F.struct(F.min("timestamp").alias("timestamp")).alias("first"),
        F.struct(F.max("timestamp").alias("timestamp")).alias("last"),
    )
    trip_starts = _assign_pieces_to_trips(pieces, gap).select(
        "device_id", "block", "trip_start"
    )
    return bucketed.join(trip_starts, ["device_id", "block"]).select(
        *points.columns, "trip_start"
    )


def _with_block(points: DataFrame, gap: timedelta) -> DataFrame:
    return points.withColumn(
        "block", time_bucket("timestamp", min(gap, block_width(points.sparkSession)))
    )


def _assign_pieces_to_trips(pieces: DataFrame, gap: timedelta) -> DataFrame:
    """Add `trip_start` and `came_from`, the last point of the previous piece (null at the start of a trip)."""
    device_window = Window.partitionBy("device_id").orderBy("block")
    is_same_trip = is_within_gap("came_from.timestamp", "first.timestamp", gap)
    return (
        pieces.withColumn("came_from", F.lag("last").over(device_window))
        .withColumn("came_from", F.when(is_same_trip, F.col("came_from")))
        .withColumn(
            "trip_start",
            F.max(F.when(F.isnull("came_from"), F.col("first.timestamp"))).over(
                device_window
            ),
        )
    )


def _merge_pieces(pieces: DataFrame, **aggregations: Column) -> DataFrame:
    trips = pieces.groupBy("device_id", "trip_start").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    return trips.select(
        "device_id",
        F.col("first.timestamp").alias("start_time"),
        F.col("last.timestamp").alias("end_time"),
        F.col("first.lat").alias("start_lat"),
        F.col("first.lon").alias("start_lon"),
        F.col("last.lat").alias("end_lat"),
        F.col("last.lon").alias("end_lon"),
        *aggregations,
    )
