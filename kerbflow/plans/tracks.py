"""Device track analysis: positions, cleaned tracks, stops, geofence visits and convoys."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import GPS, VEHICLE
from kerbflow.functions.clock import (
    MINUTE,
    micros,
    micros_between,
    time_bucket,
    is_within_gap,
)
from kerbflow.functions.domains import MOVING_THRESHOLD_KMH, MAX_SPEED_KMH, in_range
from kerbflow.functions.expressions import all_not_null
from kerbflow.functions.geo import is_valid_position
from kerbflow.operators.arrival import truncate_at_arrival
from kerbflow.operators.asof import asof_join
from kerbflow.operators.lookups import lookup_join
from kerbflow.operators.polygons import index_fences, join_fences
from kerbflow.operators.positions import fixes, track_points, with_position
from kerbflow.operators.proximity import ProximityThreshold, proximity_join
from kerbflow.operators.sequences import (
    SHARED_BLOCK_COLUMN,
    repartition_by_time_block,
    runs,
    with_neighbours,
    with_running_aggregate,
)
from kerbflow.operators.trips import TRIP_GAP, implied_kmh
from kerbflow.sources.tables import read_geofences, read_history, union_feeds
from kerbflow.storage.scratch import materialize, materialize_if_large

POSITION_MAX_AGE = timedelta(minutes=2)
MAX_REPORTING_GAP = timedelta(minutes=5)
MIN_STOP_DURATION = timedelta(minutes=3)
ENCOUNTER_THRESHOLD = ProximityThreshold(metres=50, time=timedelta(seconds=15))
MIN_CONVOY_MINUTES = 10


def fill_positions(
    records: DataFrame, vehicles: DataFrame, max_age: timedelta = POSITION_MAX_AGE
) -> DataFrame:
    """Add `lat`, `lon` and `position_time` from the device's latest preceding vehicle record within `max_age`."""
    filled = asof_join(records, fixes(vehicles), F.struct("lat", "lon"), max_age)
    return filled.select(
        *records.columns, "observed.*", F.col("observed_at").alias("position_time")
    )


def find_spikes(points: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """Find track points whose implied incoming and outgoing speeds both exceed `max_speed_kmh`."""
    point = F.struct("timestamp", "lat", "lon")
    speeds = with_neighbours(points, ["device_id"], ["lat", "lon"]).select(
        *points.columns,
        implied_kmh(F.col("previous"), point).alias("kmh_in"),
        implied_kmh(point, F.col("next")).alias("kmh_out"),
    )
    return speeds.filter(
        (F.col("kmh_in") > max_speed_kmh) & (F.col("kmh_out") > max_speed_kmh)
    )


def resample(points: DataFrame, max_gap: timedelta = MAX_REPORTING_GAP) -> DataFrame:
    """Resample each device's track to whole minutes, interpolating linearly except across gaps over `max_gap`."""
    # Each point generates the minutes after the previous point, up to and including its own timestamp.
    can_interpolate = is_within_gap("previous.timestamp", "timestamp", max_gap)
    lower_bound = F.when(can_interpolate, F.col("previous.timestamp")).otherwise(
        F.timestamp_micros(F.unix_micros("timestamp") - 1)
    )
    first_minute = time_bucket(lower_bound, MINUTE) + 1
    last_minute = time_bucket("timestamp", MINUTE)
    minutes = (
        with_neighbours(points, ["device_id"], ["lat", "lon"])
        .withColumn(
            "minute",
            F.explode(
                F.when(
                    first_minute <= last_minute, F.sequence(first_minute, last_minute)
                )
            ),
        )
        .withColumn("minute_time", F.timestamp_micros(F.col("minute") * micros(MINUTE)))
    )

    is_interpolated = F.col("minute_time") != F.col("timestamp")
    fraction = F.try_divide(
        micros_between("previous.timestamp", "minute_time"),
        micros_between("previous.timestamp", "timestamp"),
    )

    def interpolate(axis: str) -> Column:
        start, end = F.col("previous")[axis], F.col(axis)
        return (
            F.when(is_interpolated, start + (end - start) * fraction)
            .otherwise(end)
            .alias(axis)
        )

    return minutes.select(
        "device_id",
        "minute_time",
        interpolate("lat"),
        interpolate("lon"),
        is_interpolated.alias("interpolated"),
    )


def find_stops(
    vehicles: DataFrame,
    min_duration: timedelta = MIN_STOP_DURATION,
    max_gap: timedelta = MAX_REPORTING_GAP,
) -> DataFrame:
    """Find periods in which a device continuously reported being stopped, and when it next reported moving."""

    def is_same_run(previous: Column, current: Column) -> Column:
        return (previous["stopped"] == current["stopped"]) & is_within_gap(
            previous["timestamp"], current["timestamp"], max_gap
        )

    motion_states = (
        vehicles.filter(all_not_null("device_id", "timestamp") & in_range("speed"))
        .groupBy("device_id", "timestamp")
        .agg((F.max("speed") < MOVING_THRESHOLD_KMH).alias("stopped"))
    )
    stops = (
        runs(motion_states, ["device_id"], ["stopped"], is_same_run)
        .filter("first.stopped")
        .select(
            "device_id",
            F.col("first.timestamp").alias("start_time"),
            F.col("last.timestamp").alias("end_time"),
            F.col("size").alias("instants"),
            F.when(~F.col("next.stopped"), F.col("next.timestamp")).alias(
                "drove_off_at"
            ),
        )
    )
    # For a stop that ends in a reporting gap, backfill `moved_at` from the next stop that has a departure time.
    filled = with_running_aggregate(
        materialize(stops, "stops"),
        "moved_at",
        F.min,
        F.col("drove_off_at"),
        ["device_id"],
        "end_time",
        backwards=True,
    )
    return filled.filter(
        micros_between("start_time", "end_time") >= micros(min_duration)
    ).drop("drove_off_at")


def find_visits(
    points: DataFrame, fences: DataFrame, max_gap: timedelta = TRIP_GAP
) -> DataFrame:
    """Find each continuous visit of a device to a geofence. A point outside or a gap over `max_gap` ends it."""

    def is_same_visit(previous: Column, current: Column) -> Column:
        # Points within `max_gap` cannot span a whole block, so a block's last point is adjacent to the next's first.
        crosses_blocks = previous["is_last"] & F.isnull(current["previous_time"])
        is_adjacent = crosses_blocks | (
            current["previous_time"] == previous["timestamp"]
        )
        return is_adjacent & is_within_gap(
            previous["timestamp"], current["timestamp"], max_gap
        )

    points = repartition_by_time_block(points, ["device_id"], at_least=max_gap)
    partition_keys = (
        ["device_id", SHARED_BLOCK_COLUMN]
        if SHARED_BLOCK_COLUMN in points.columns
        else ["device_id"]
    )
    linked_points = with_neighbours(points, partition_keys).select(
        *points.columns,
        F.col("previous.timestamp").alias("previous_time"),
        F.isnull("next").alias("is_last"),
    )
    inside_points = join_fences(
        linked_points, index_fences(fences.select("fence_id", "ring"))
    ).select("fence.*", *linked_points.columns)
    return runs(
        inside_points,
        ["fence_id", "device_id"],
        ["previous_time", "is_last"],
        is_same_visit,
    ).select(
        "fence_id",
        "device_id",
        F.col("first.timestamp").alias("entered_at"),
        F.col("last.timestamp").alias("last_inside_at"),
        F.col("size").alias("points"),
    )


def find_convoys(
    points: DataFrame,
    threshold: ProximityThreshold = ENCOUNTER_THRESHOLD,
    min_minutes: int = MIN_CONVOY_MINUTES,
) -> DataFrame:
    """Find device pairs with encounters in at least `min_minutes` distinct minutes, by the first device's clock.

    Devices with too few points to qualify are filtered out first, so a dense cluster of them cannot inflate the join.
    """
    points = materialize(points, "track-points")
    minutes_per_point = 2 * threshold.time // MINUTE + 2
    sparse_devices = (
        points.groupBy("device_id")
        .count()
        .filter(F.col("count") * minutes_per_point < min_minutes)
    )
    points = lookup_join(
        points,
        materialize_if_large(sparse_devices.select("device_id"), "devices"),
        ["device_id"],
        "left_anti",
    )

    probe, target = F.col("probe"), F.col("target")
    probe_is_first = probe["device_id"] < target["device_id"]
    # A forward-only join finds each encounter once, but simultaneous points match both ways and need deduplicating.
    is_canonical_pair = probe_is_first | (probe["timestamp"] < target["timestamp"])
    encounters = (
        proximity_join(
            points, points, threshold, look_back=False, differing="device_id"
        )
        .filter(is_canonical_pair)
        .select(
            F.least(probe["device_id"], target["device_id"]).alias("device_a"),
            F.greatest(probe["device_id"], target["device_id"]).alias("device_b"),
            F.when(probe_is_first, probe["timestamp"])
            .otherwise(target["timestamp"])
            .alias("time"),
        )
    )
    pairs = encounters.groupBy("device_a", "device_b").agg(
        F.count("*").alias("meetings"),
        F.count_distinct(time_bucket("time", MINUTE)).alias("minutes_together"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    return pairs.filter(F.col("minutes_together") >= min_minutes)


def extract_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numeric latitude and longitude, with a validity flag, for every landed record of every feed."""
    records = union_feeds(lambda feed: read_history(spark, data_dir, feed))
    return with_position(records).select(
        "feed",
        "id",
        "device_id",
        "timestamp",
        "lat",
        "lon",
        is_valid_position().alias("valid"),
    )


def cut_tracks_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's landed readings from before it first reached the destination."""
    en_route = truncate_at_arrival(read_history(spark, data_dir, VEHICLE))
    return en_route.select("id", "device_id", "timestamp", "lat", "lon", "speed")


def fill_gps_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich GPS records, which have no location, with their device's latest known position."""
    gps = read_history(spark, data_dir, GPS).select(
        "id", "device_id", "timestamp", "speed"
    )
    return fill_positions(gps, read_history(spark, data_dir, VEHICLE))


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find position outliers that imply impossible speeds, indicating bad fixes or shared device ids."""
    return find_spikes(track_points(read_history(spark, data_dir, VEHICLE)))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular readings to one position per device and whole minute."""
    return resample(track_points(read_history(spark, data_dir, VEHICLE)))


def stop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each vehicle was stationary but still reporting."""
    return find_stops(read_history(spark, data_dir, VEHICLE))


def geofence_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every visit of a device to a geofence."""
    return find_visits(
        track_points(read_history(spark, data_dir, VEHICLE)),
        read_geofences(spark, data_dir),
    )


def convoy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of devices that repeatedly travel together."""
    return find_convoys(track_points(read_history(spark, data_dir, VEHICLE)))
