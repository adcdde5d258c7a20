"""Incident analytics: resolution times, nearby traffic and snapshots, and duplicate report clustering."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import EMERGENCY, TRAFFIC, VEHICLE
from kerbflow.functions.clock import seconds_between, utc_date
from kerbflow.functions.domains import INCIDENT_TYPES, in_range, is_incident
from kerbflow.functions.expressions import all_not_null
from kerbflow.operators.components import with_cluster
from kerbflow.operators.lookups import lookup_join
from kerbflow.operators.percentiles import exact_percentiles
from kerbflow.operators.positions import fixes, filter_valid_positions
from kerbflow.operators.proximity import ProximityThreshold, knn_join, proximity_join
from kerbflow.operators.sequences import with_running_aggregate
from kerbflow.sources.tables import read_history
from kerbflow.storage.scratch import materialize, materialize_if_large

SURROUNDINGS_THRESHOLD = ProximityThreshold(metres=300, time=timedelta(minutes=10))
EVIDENCE_THRESHOLD = ProximityThreshold(metres=500, time=timedelta(minutes=2))
SAME_EVENT_THRESHOLD = ProximityThreshold(metres=200, time=timedelta(minutes=10))
SNAPSHOTS_PER_INCIDENT = 3

_POINT_COLUMNS = ["timestamp", "lat", "lon"]


def locate_incidents(
    reports: DataFrame, types: Sequence[str] = INCIDENT_TYPES
) -> DataFrame:
    """Return the timestamp, position and type of each incident's earliest geolocated report of the given types."""
    valid = filter_valid_positions(
        reports.filter(
            all_not_null("incident_id", "timestamp") & F.col("type").isin(*types)
        )
    )
    earliest = valid.groupBy("incident_id").agg(
        F.min(F.struct(*_POINT_COLUMNS, "type")).alias("report")
    )
    return earliest.select("incident_id", "report.*")


def build_lifecycles(reports: DataFrame) -> DataFrame:
    """Return `type`, `opened_at`, `closed_at` and `reopened` for each incident that was ever active.

    Resolutions that precede the first active report are ignored.
    """
    valid = reports.filter(all_not_null("incident_id", "timestamp") & is_incident())
    is_active = F.col("status") == "Active"
    is_resolved = F.col("status") == "Resolved"
    event_time = F.col("timestamp")
    incidents = valid.groupBy("incident_id").agg(
        F.min(F.when(is_active, F.struct(event_time.alias("opened_at"), "type"))).alias(
            "opening"
        ),
        F.max(F.when(is_active, event_time)).alias("last_active_at"),
        F.min(F.when(is_resolved, event_time)).alias("first_resolved_at"),
    )
    incidents = materialize_if_large(
        incidents.filter(F.isnotnull("opening"))
        .select("*", "opening.*")
        .drop("opening"),
        "incidents",
    )

    # Only the few incidents whose first resolution precedes their opening need a second pass over the reports.
    resolved_before_open = F.col("first_resolved_at") < F.col("opened_at")
    out_of_order = materialize_if_large(
        incidents.filter(resolved_before_open).select("incident_id", "opened_at"),
        "incidents",
    )
    later_resolutions = (
        lookup_join(
            valid.filter(is_resolved).select("incident_id", "timestamp"),
            out_of_order,
            ["incident_id"],
            "inner",
        )
        .filter(event_time >= F.col("opened_at"))
        .groupBy("incident_id")
        .agg(F.min(event_time).alias("later_resolved_at"))
    )
    closed_at = F.when(resolved_before_open, F.col("later_resolved_at")).otherwise(
        F.col("first_resolved_at")
    )
    is_reopened = F.coalesce(F.col("last_active_at") > closed_at, F.lit(False))
    return incidents.join(later_resolutions, "incident_id", "left").select(
        "incident_id",
        "type",
        "opened_at",
        closed_at.alias("closed_at"),
        is_reopened.alias("reopened"),
    )


def summarise_resolution(incidents: DataFrame) -> DataFrame:
    """Compute total, resolved and reopened counts and resolution time percentiles per opening day and type."""
    group_keys = ["day", "type"]
    durations = incidents.select(
        utc_date("opened_at").alias("day"),
        "type",
        "reopened",
        seconds_between("opened_at", "closed_at").alias("seconds"),
    )
    durations = materialize(durations, "durations")
    counts = durations.groupBy(*group_keys).agg(
        F.count("*").alias("incidents"),
        F.count("seconds").alias("resolved"),
        F.count_if("reopened").alias("reopened"),
    )
    percentiles = exact_percentiles(
        durations, group_keys, "seconds", {"median_seconds": 0.5, "p90_seconds": 0.9}
    )
    return counts.join(percentiles, group_keys, "left")


def count_open_incidents(incidents: DataFrame) -> DataFrame:
    """Compute the running count of open incidents after each timestamp at which one opens or closes."""

    def make_change(time_col: str, is_opening: bool) -> Column:
        return F.struct(
            F.col(time_col).alias("change_time"), F.lit(is_opening).alias("opens")
        )

    changes = (
        incidents.select(
            F.inline(
                F.array(make_change("opened_at", True), make_change("closed_at", False))
            )
        )
        .filter(F.isnotnull("change_time"))
        .groupBy("change_time")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
    )
    net_change = F.col("opened") - F.col("closed")
    return with_running_aggregate(
        materialize(changes, "changes"),
        "open_after",
        F.sum,
        net_change,
        time="change_time",
    )


def summarise_nearby_traffic(
    incidents: DataFrame,
    vehicles: DataFrame,
    threshold: ProximityThreshold = SURROUNDINGS_THRESHOLD,
) -> DataFrame:
    """Count the devices within `threshold` of each geolocated incident, with mean speeds up to and after its time.

    Incidents are deduplicated by position and timestamp before the proximity join.
    """
    readings = fixes(vehicles.filter(in_range("speed"))).select(
        *_POINT_COLUMNS, "device_id", "speed"
    )
    is_before = F.col("target.timestamp") <= F.col("probe.timestamp")
    speed_before = F.when(is_before, F.col("target.speed"))
    speed_after = F.when(~is_before, F.col("target.speed"))
    stats = (
        proximity_join(
            incidents.select(*_POINT_COLUMNS).distinct(), readings, threshold
        )
        .groupBy(*(f"probe.{name}" for name in _POINT_COLUMNS))
        .agg(
            F.count_distinct("target.device_id").alias("devices"),
            F.count(speed_before).alias("readings_before"),
            F.avg(speed_before).alias("mean_speed_before"),
            F.count(speed_after).alias("readings_after"),
            F.avg(speed_after).alias("mean_speed_after"),
        )
    )
    return (
        lookup_join(incidents, stats, _POINT_COLUMNS)
        .select(
            "incident_id",
            "type",
            F.col("timestamp").alias("incident_time"),
            *stats.drop(*_POINT_COLUMNS).columns,
        )
        .fillna(0, ["devices", "readings_before", "readings_after"])
    )


def find_evidence(
    incidents: DataFrame,
    traffic: DataFrame,
    threshold: ProximityThreshold = EVIDENCE_THRESHOLD,
    k: int = SNAPSHOTS_PER_INCIDENT,
) -> DataFrame:
    """Find the `k` nearest camera records within `threshold` of each geolocated incident, ranked by `nearness`."""
    valid = filter_valid_positions(
        traffic.filter(all_not_null("id", "camera_id", "timestamp"))
    )
    records = materialize(
        valid.select(*_POINT_COLUMNS, "id", "camera_id").distinct(), "camera-records"
    )
    incident_points = incidents.select(*_POINT_COLUMNS).distinct()
    nearest = knn_join(
        incident_points,
        records,
        threshold,
        k,
        tiebreak=["timestamp", "id", "camera_id"],
    ).select(
        "probe.*",
        "nearness",
        F.col("target.id").alias("record_id"),
        "target.camera_id",
        F.col("target.timestamp").alias("snapshot_time"),
        "metres",
    )
    return lookup_join(
        incidents.select("incident_id", *_POINT_COLUMNS),
        nearest,
        _POINT_COLUMNS,
        "inner",
    ).drop(*_POINT_COLUMNS)


def cluster_incidents(
    incidents: DataFrame, threshold: ProximityThreshold = SAME_EVENT_THRESHOLD
) -> DataFrame:
    """Assign each geolocated incident to an event: a connected component of nearby incidents of the same type."""
    clustered = with_cluster(incidents, threshold, same=["type"])
    members = materialize(
        clustered.select("incident_id", "timestamp", "component"), "event-members"
    )
    events = members.groupBy("component").agg(
        F.min("incident_id").alias("event_id"),
        F.count("*").alias("event_size"),
        F.min("timestamp").alias("event_start"),
    )
    return lookup_join(members.drop("timestamp"), events, ["component"], "inner").drop(
        "component"
    )


def _read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        locate_incidents(read_history(spark, data_dir, EMERGENCY)), "incidents"
    )


def incident_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resolved and reopened incident counts and resolution times per day and type."""
    return summarise_resolution(
        build_lifecycles(read_history(spark, data_dir, EMERGENCY))
    )


def open_incidents_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the citywide count of open incidents over time, for emergency services capacity planning."""
    return count_open_incidents(
        build_lifecycles(read_history(spark, data_dir, EMERGENCY))
    )


def traffic_around_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of vehicles near each incident and their mean speed before and after it."""
    return summarise_nearby_traffic(
        _read_incidents(spark, data_dir), read_history(spark, data_dir, VEHICLE)
    )


def incident_nearest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest camera records captured around the time of each incident, for use as evidence."""
    return find_evidence(
        _read_incidents(spark, data_dir), read_history(spark, data_dir, TRAFFIC)
    )


def link_duplicate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate incidents reported by different devices into events."""
    return cluster_incidents(_read_incidents(spark, data_dir))
