"""Split readings into per-vehicle tracks when vehicles share a device id, such as the factory default.

Most vehicles can be distinguished by their attributes. *Twins*, vehicles with the same id and attributes that drive
at the same time, are detected by repeated implausible position jumps, or by a reporting rate too high for a single
vehicle. Only their readings are linked into chains by motion: two readings are linked if each is the other's most
plausible neighbour. Chains that don't overlap in time are then assigned to the same vehicle, which minimizes the
number of twins.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import VEHICLE
from kerbflow.functions.clock import HOUR, seconds_between, shifted, time_bucket
from kerbflow.functions.domains import plausible, tidy
from kerbflow.functions.expressions import all_not_null
from kerbflow.functions.geo import is_valid_position
from kerbflow.operators.components import with_component
from kerbflow.operators.lookups import lookup_join
from kerbflow.operators.positions import with_position
from kerbflow.operators.proximity import ProximityThreshold, proximity_join
from kerbflow.operators.sequences import (
    with_busy_period,
    with_neighbours,
    with_running_aggregate,
)
from kerbflow.operators.trips import implied_kmh
from kerbflow.sources.tables import read_history
from kerbflow.storage.scratch import leaves_only_result, materialize

VEHICLE_ATTRIBUTES = ["make", "model", "year", "fuel_type"]
MAX_SPEED_KMH = 150
# Search range for a vehicle's next reading, wide enough to tolerate a few missing readings.
NEXT_READING_THRESHOLD = ProximityThreshold(3000, timedelta(minutes=4))
# A bad GPS fix isolates one reading between two impossible legs. This many in an hour indicate twins instead.
ISOLATED_READINGS_PER_HOUR = 4
# Minimum interval between new positions from a single vehicle.
MIN_TICK_INTERVAL = timedelta(seconds=30)
# A vehicle occasionally reports two positions for one timestamp. This many in an hour indicate synchronized twins.
CONCURRENT_READINGS_PER_HOUR = 4

_VEHICLE_KEYS = ["device_id", "vehicle"]
_POINT_COLUMNS = ["timestamp", "lat", "lon"]


@leaves_only_result
def split_tracks(vehicles: DataFrame) -> DataFrame:
    """Return every reading that has a device id and a timestamp, with its vehicle's `track_id`.

    A track is identified by the device id, the normalized VEHICLE_ATTRIBUTES and the `twin` number. Readings that
    can't be linked by motion, because they have no position or no neighbours, default to twin 0.
    """
    attributes = F.struct(
        *(
            (plausible if name == "year" else tidy)(name).alias(name)
            for name in VEHICLE_ATTRIBUTES
        )
    )
    readings = with_position(
        vehicles.filter(all_not_null("device_id", "timestamp"))
    ).select(
        "id",
        "device_id",
        *_POINT_COLUMNS,
        plausible("speed").alias("speed"),
        attributes.alias("vehicle"),
    )
    readings = materialize(_impute_vehicle_attributes(readings), "readings")
    points = (
        readings.filter(is_valid_position())
        .groupBy(*_VEHICLE_KEYS, *_POINT_COLUMNS)
        .agg(F.min("speed").alias("speed"))
    )
    twin_points = materialize(
        lookup_join(
            points, _find_shared_vehicle_keys(points), _VEHICLE_KEYS, "left_semi"
        ),
        "twins",
    )
    assigned = lookup_join(
        readings,
        materialize(_assign_track_numbers(twin_points), "twins"),
        [*_VEHICLE_KEYS, *_POINT_COLUMNS],
    ).fillna({"twin": 0})
    track_id = F.md5(F.to_json(F.struct(*_VEHICLE_KEYS, "twin"))).alias("track_id")
    return assigned.select(
        "id", "device_id", *_POINT_COLUMNS, "vehicle.*", "twin", track_id
    )


def _impute_vehicle_attributes(readings: DataFrame) -> DataFrame:
    """Fill a single missing attribute from the device's most frequent matching set of attributes in that hour."""
    hourly = readings.withColumn("hour", time_bucket("timestamp", HOUR))
    complete_counts = (
        hourly.filter(all_not_null(*(f"vehicle.{name}" for name in VEHICLE_ATTRIBUTES)))
        .groupBy(*_VEHICLE_KEYS, "hour")
        .count()
    )
    masked_variants = F.array(
        *(F.col("vehicle").withField(name, F.lit(None)) for name in VEHICLE_ATTRIBUTES)
    )
    candidate = F.struct("count", "vehicle").alias("option")
    candidates = complete_counts.select(
        "device_id", "hour", candidate, F.explode(masked_variants).alias("vehicle")
    )
    best_matches = materialize(
        candidates.groupBy(*_VEHICLE_KEYS, "hour").agg(
            F.max("option")["vehicle"].alias("guess")
        ),
        "guesses",
    )
    imputed = lookup_join(hourly, best_matches, [*_VEHICLE_KEYS, "hour"]).withColumn(
        "vehicle", F.coalesce("guess", "vehicle")
    )
    return imputed.select(*readings.columns)


def _find_shared_vehicle_keys(points: DataFrame) -> DataFrame:
    current = F.struct(*_POINT_COLUMNS)
    linked = with_neighbours(
        points, _VEHICLE_KEYS, ["lat", "lon"], tiebreak=["lat", "lon"]
    )
    leg_speeds = implied_kmh(F.col("previous"), current), implied_kmh(
        current, F.col("next")
    )
    is_isolated = all_not_null("previous", "next") & ~(
        F.least(*leg_speeds) <= MAX_SPEED_KMH
    ).eqNullSafe(True)
    previous = F.col("previous")
    following = F.col("next")
    is_concurrent = following["timestamp"] == current["timestamp"]
    # A reading resent with a slightly later timestamp doesn't count as a separate tick.
    is_resent = _is_within_tick(previous, current) & ~_has_moved(previous, current)
    is_too_frequent = (
        _is_within_tick(current, following)
        & _has_moved(current, following)
        & ~is_concurrent
        & ~is_resent.eqNullSafe(True)
    )
    has_twins = (
        (F.count_if(is_isolated) >= ISOLATED_READINGS_PER_HOUR)
        | (F.count_if(is_concurrent) >= CONCURRENT_READINGS_PER_HOUR)
        | (F.count_if(is_too_frequent) > 0)
    )
    hourly_flags = linked.groupBy(*_VEHICLE_KEYS, time_bucket("timestamp", HOUR)).agg(
        has_twins.alias("has_twins")
    )
    return materialize(
        hourly_flags.filter("has_twins").select(*_VEHICLE_KEYS).distinct(), "twins"
    )


def _is_within_tick(earlier: Column, later: Column) -> Column:
    return (
        seconds_between(earlier["timestamp"], later["timestamp"])
        < MIN_TICK_INTERVAL.total_seconds()
    )


def _has_moved(earlier: Column, later: Column) -> Column:
    return (earlier["lat"] != later["lat"]) | (earlier["lon"] != later["lon"])


def _assign_track_numbers(points: DataFrame) -> DataFrame:
    """Return the `twin` number of each point that is linked to another point."""
    nodes = points.withColumn(
        "node",
        F.to_json(F.struct(*_VEHICLE_KEYS, F.unix_micros("timestamp"), "lat", "lon")),
    )
    labelled = materialize(
        with_component(nodes, _find_mutual_best_legs(nodes)), "chains"
    )
    chains = labelled.groupBy(*_VEHICLE_KEYS, "component").agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end")
    )
    multi_point_chains = materialize(
        chains.filter(F.col("start") < F.col("end")), "chains"
    )
    twins = materialize(assign_chains_to_tracks(multi_point_chains), "twins")
    return lookup_join(labelled, twins, ["component"], "inner").select(
        *_VEHICLE_KEYS, *_POINT_COLUMNS, "twin"
    )


def assign_chains_to_tracks(chains: DataFrame) -> DataFrame:
    """Assign a `twin` number to each `component`, a chain for one `device_id` and `vehicle` from `start` to `end`.

    This is interval partitioning: a chain reuses the most recently released number, or gets a new one if none is
    free. Its predecessor is therefore the latest chain that ended with as many other active chains (`others`) as
    there are at its own start. This needs only running sums and adjacent rows, which are computed per time block
    regardless of how long a busy period lasts.
    """
    # All twin numbers are released when a busy period ends, so each period is numbered independently.
    keys = [*_VEHICLE_KEYS, "period"]
    # The end is inclusive: a twin is still active at the timestamp of its last reading.
    event_times = {1: F.col("start"), -1: shifted("end", timedelta(microseconds=1))}
    boundaries = F.array(
        *(
            F.struct(time.alias("timestamp"), F.lit(delta).alias("change"))
            for delta, time in event_times.items()
        )
    )
    events = with_busy_period(chains, _VEHICLE_KEYS).select(
        *keys, F.col("component").alias("node"), F.inline(boundaries)
    )
    events_by_time = events.groupBy(*keys, "timestamp").agg(
        F.sort_array(F.collect_list(F.struct("change", "node"))).alias("events"),
        F.count_if(F.col("change") < 0).alias("ended"),
    )
    net_change = F.size("events") - 2 * F.col("ended")
    running_counts = with_running_aggregate(
        materialize(events_by_time, "chains"),
        "driving",
        F.sum,
        net_change,
        keys,
        inclusive=False,
    )

    # At the same timestamp, end events sort before start events.
    event_index = F.col("place")
    other_active = F.col("driving") + F.when(
        F.col("change") < 0, -1 - event_index
    ).otherwise(event_index - 2 * F.col("ended"))
    ordered_events = running_counts.fillna({"driving": 0}).select(
        "*", F.posexplode("events").alias("place", "event")
    )
    levels = ordered_events.select("*", "event.*").select(
        *keys, "timestamp", "change", "node", other_active.alias("others")
    )
    linked = with_neighbours(
        levels, [*keys, "others"], ["node"], tiebreak=["change"]
    ).filter(F.col("change") > 0)
    starts = materialize(
        linked.select("node", "others", F.col("previous.node").alias("follows")),
        "chains",
    )

    tracks = with_component(
        starts,
        starts.select(F.col("node").alias("one"), F.col("follows").alias("other")),
    )
    track_numbers = tracks.filter(F.isnull("follows")).select(
        "component", F.col("others").cast("int").alias("twin")
    )
    return lookup_join(
        tracks, materialize(track_numbers, "twins"), ["component"]
    ).select(F.col("node").alias("component"), "twin")


def _find_mutual_best_legs(points: DataFrame) -> DataFrame:
    """Return the legs with the lowest cost for both endpoints, based on time gap and deviation from reported speeds."""
    probe, target = F.col("probe"), F.col("target")
    kmh = implied_kmh(probe, target)
    speed_error = sum(
        F.abs(kmh - F.coalesce(endpoint["speed"], F.lit(0.0)))
        for endpoint in (probe, target)
    )
    cost = seconds_between(probe["timestamp"], target["timestamp"]) + speed_error / 2
    pairs = proximity_join(
        points, points, NEXT_READING_THRESHOLD, look_back=False, same=_VEHICLE_KEYS
    ).filter(kmh <= MAX_SPEED_KMH)
    legs = pairs.select(
        F.struct(cost, probe["node"].alias("one"), target["node"].alias("other")).alias(
            "leg"
        )
    )
    candidates = legs.select(
        "leg", F.posexplode(F.array("leg.one", "leg.other")).alias("side", "node")
    )
    best_legs = candidates.groupBy("side", "node").agg(F.min("leg").alias("leg"))
    return best_legs.groupBy("leg.one", "leg.other").count().filter(F.col("count") == 2)


def split_shared_device_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vehicle history and assign each reading to a per-vehicle track, even if its device id is shared."""
    return split_tracks(read_history(spark, data_dir, VEHICLE))
