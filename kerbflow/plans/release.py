"""Datasets for external release: anonymised trip counts and evidence for low-emission zone charges."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import VEHICLE
from kerbflow.functions.clock import floor_time, utc_date
from kerbflow.functions.domains import in_range, tidy
from kerbflow.functions.expressions import any_of
from kerbflow.functions.geo import grid_cell
from kerbflow.operators.lookups import lookup_join
from kerbflow.operators.polygons import index_fences, join_fences
from kerbflow.operators.positions import fixes
from kerbflow.operators.trips import extract_trip_endpoints
from kerbflow.sources.tables import read_geofences, read_history
from kerbflow.storage.scratch import materialize

MIN_RELEASE_DEVICES = 3
# Grid cells per degree and hours per period, from the finest grain to the coarsest.
RELEASE_GRAINS = ((100, 1), (20, 3), (10, 24))

# First model year exempt from low-emission zone charges, by fuel type. Other fuel types are always exempt.
FIRST_EXEMPT_YEAR = {"petrol": 2017, "diesel": 2022}


def generalise_trips(
    trips: DataFrame,
    min_devices: int = MIN_RELEASE_DEVICES,
    grains: Sequence[tuple[int, int]] = RELEASE_GRAINS,
) -> DataFrame:
    """Count trips by origin, destination and period, with at least `min_devices` devices per group (k-anonymity).

    Each trip is counted at the finest grain at which its group has enough distinct devices among the trips
    not yet counted. Trips below the threshold even at the coarsest grain are suppressed into one row with null
    location and time, so the counts still sum to the total. Device ids are compared ignoring case and
    surrounding spaces, and blank ids do not count as devices.
    """
    group_keys = [
        "cells_per_degree",
        "hours",
        "period_start",
        "from_lat",
        "from_lon",
        "to_lat",
        "to_lon",
    ]
    counts = [
        F.count("*").alias("trips"),
        F.count_distinct(tidy("device_id")).alias("devices"),
    ]
    released = []
    for cells_per_degree, hours in grains:
        generalised = materialize(trips, "trips").select(
            "*",
            F.lit(cells_per_degree).alias("cells_per_degree"),
            F.lit(hours).alias("hours"),
            floor_time("start_time", timedelta(hours=hours)).alias("period_start"),
            *grid_cell(cells_per_degree, "from", "start_lat", "start_lon"),
            *grid_cell(cells_per_degree, "to", "end_lat", "end_lon"),
        )
        releasable = materialize(
            generalised.groupBy(*group_keys)
            .agg(*counts)
            .filter(F.col("devices") >= min_devices),
            "released",
        )
        trips = lookup_join(generalised, releasable, group_keys, "left_anti").drop(
            *group_keys
        )
        released.append(releasable)
    suppressed = trips.agg(*counts).filter(F.col("trips") > 0)
    return reduce(DataFrame.unionByName, released).unionByName(
        suppressed, allowMissingColumns=True
    )


def find_chargeable_days(
    vehicles: DataFrame,
    fences: DataFrame,
    first_exempt_year: Mapping[str, int] = FIRST_EXEMPT_YEAR,
) -> DataFrame:
    """Return one row per low-emission zone, UTC day and device that reported a non-exempt vehicle in the zone.

    The device must be seen inside at two distinct timestamps, so a single bad fix cannot trigger a charge. Fuel
    type and year come from the first sighting. `attributes_conflict` is true if the device also reported another
    fuel type or year anywhere that day: the sightings may be of several vehicles and need review before billing.
    """
    readings = vehicles.withColumns(
        {"fuel_type": tidy("fuel_type"), "day": utc_date("timestamp")}
    )
    readings = readings.filter(F.isnotnull("fuel_type") & in_range("year"))
    attributes = F.struct("fuel_type", "year")
    has_conflict = (F.min(attributes) != F.max(attributes)).alias("attributes_conflict")
    device_days = readings.groupBy("day", "device_id").agg(has_conflict)

    is_chargeable = any_of(
        (F.col("fuel_type") == fuel) & (F.col("year") < year)
        for fuel, year in first_exempt_year.items()
    )
    zones = index_fences(
        fences.filter(F.col("kind") == "low_emission").select("fence_id", "ring")
    )
    first_sighting = F.min(
        F.struct(F.col("timestamp").alias("first_seen"), "fuel_type", "year")
    ).alias("first")
    charges = (
        join_fences(fixes(readings.filter(is_chargeable)), zones)
        .groupBy("fence.fence_id", "day", "device_id")
        .agg(first_sighting, F.max("timestamp").alias("last_seen"))
        .select(
            "fence_id",
            "day",
            "device_id",
            "first.fuel_type",
            "first.year",
            "first.first_seen",
            "last_seen",
        )
        .filter(F.col("first_seen") < F.col("last_seen"))
    )
    return charges.join(device_days, ["day", "device_id"]).select(
        *charges.columns, "attributes_conflict"
    )


def anonymous_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return origin-destination trip counts for publication, generalised just enough not to single out a device."""
    return generalise_trips(
        extract_trip_endpoints(read_history(spark, data_dir, VEHICLE)).filter(
            F.col("seconds") > 0
        )
    )


def low_emission_zone_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billable days on which a non-exempt petrol or diesel vehicle drove in a low-emission zone."""
    return find_chargeable_days(
        read_history(spark, data_dir, VEHICLE), read_geofences(spark, data_dir)
    )
