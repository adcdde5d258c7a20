"""Trip analytics: summaries, origin-destination flows and trajectory simplification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import VEHICLE
from kerbflow.functions.geo import grid_cell
from kerbflow.operators.percentiles import exact_percentiles
from kerbflow.operators.polylines import simplify
from kerbflow.operators.positions import track_points
from kerbflow.operators.trips import (
    summarise_trips,
    extract_trip_endpoints,
    with_trip_start,
)
from kerbflow.sources.tables import read_history
from kerbflow.storage.scratch import materialize

SHAPE_TOLERANCE_DEGREES = 0.0005


def count_flows(trips: DataFrame) -> DataFrame:
    """Compute the trip count, distinct device count and median duration per origin-destination cell pair."""
    od_keys = ["from_lat", "from_lon", "to_lat", "to_lon"]
    od_trips = trips.filter(F.col("seconds") > 0).select(
        *grid_cell(name="from", lat="start_lat", lon="start_lon"),
        *grid_cell(name="to", lat="end_lat", lon="end_lon"),
        "device_id",
        "seconds",
    )
    od_trips = materialize(od_trips, "trips")
    counts = od_trips.groupBy(*od_keys).agg(
        F.count("*").alias("trips"), F.count_distinct("device_id").alias("devices")
    )
    return counts.join(
        exact_percentiles(od_trips, od_keys, "seconds", {"median_seconds": 0.5}),
        od_keys,
    )


def simplify_trips(
    points: DataFrame, tolerance: float = SHAPE_TOLERANCE_DEGREES
) -> DataFrame:
    """Simplify each trip's polyline to within `tolerance` degrees and return the retained track points."""
    trip_points = materialize(
        with_trip_start(materialize(points, "track-points")), "trip-points"
    )
    return simplify(trip_points, tolerance).select(
        "device_id", "timestamp", "trip_start", "lat", "lon"
    )


def trip_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each device's trips: endpoints, length and whether they reached the destination."""
    return summarise_trips(track_points(read_history(spark, data_dir, VEHICLE)))


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip counts and median durations between grid cells."""
    return count_flows(extract_trip_endpoints(read_history(spark, data_dir, VEHICLE)))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trip's trajectory for map rendering and long-term storage."""
    return simplify_trips(track_points(read_history(spark, data_dir, VEHICLE)))
