"""Traffic flow metrics: congestion, travel times between cameras, and the effect of weather."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import TRAFFIC, VEHICLE, WEATHER
from kerbflow.functions.clock import seconds_between, utc_hour, is_within_gap
from kerbflow.functions.domains import (
    WEATHER_CONDITIONS,
    WEATHER_MAX_AGE,
    in_range,
    is_moving,
    tidy,
)
from kerbflow.functions.geo import CELL_COLUMNS, grid_cell
from kerbflow.operators.asof import group_by_key_and_timestamp, forward_fill
from kerbflow.operators.percentiles import exact_percentiles
from kerbflow.operators.positions import filter_valid_positions
from kerbflow.operators.sequences import with_neighbours
from kerbflow.operators.trips import TRIP_GAP
from kerbflow.sources.tables import read_history
from kerbflow.storage.scratch import materialize

FREE_FLOW_PERCENTILE = 0.85


def compute_congestion(vehicles: DataFrame) -> DataFrame:
    """Compare the median speed of moving vehicles per grid cell and hour of day with the cell's free-flow speed."""
    cell_hour_keys = [*CELL_COLUMNS, "hour_of_day"]
    moving = filter_valid_positions(
        vehicles.filter(F.isnotnull("timestamp") & is_moving())
    )
    readings = moving.select(
        *grid_cell(), utc_hour("timestamp").alias("hour_of_day"), "device_id", "speed"
    )
    readings = materialize(readings, "readings")
    return (
        readings.groupBy(*cell_hour_keys)
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("device_id").alias("devices"),
        )
        .join(
            exact_percentiles(readings, cell_hour_keys, "speed", {"median_speed": 0.5}),
            cell_hour_keys,
        )
        .join(
            exact_percentiles(
                readings,
                CELL_COLUMNS,
                "speed",
                {"free_flow_speed": FREE_FLOW_PERCENTILE},
            ),
            CELL_COLUMNS,
        )
        .withColumn("speed_ratio", F.col("median_speed") / F.col("free_flow_speed"))
    )


def compute_camera_travel_times(
    traffic: DataFrame, max_gap: timedelta = TRIP_GAP
) -> DataFrame:
    """Compute flow counts and travel time percentiles per ordered camera pair from consecutive device sightings."""
    sighting_columns = ["device_id", "timestamp", "camera_id"]
    sightings = (
        traffic.withColumn("camera_id", tidy("camera_id"))
        .select(*sighting_columns)
        .dropna()
        .distinct()
    )
    passages = (
        with_neighbours(sightings, ["device_id"], ["camera_id"], tiebreak=["camera_id"])
        .filter(is_within_gap("previous.timestamp", "timestamp", max_gap))
        .select(
            F.col("previous.camera_id").alias("from_camera"),
            F.col("camera_id").alias("to_camera"),
            "device_id",
            seconds_between("previous.timestamp", "timestamp").alias("seconds"),
        )
        .filter((F.col("from_camera") != F.col("to_camera")) & (F.col("seconds") > 0))
    )
    passages = materialize(passages, "passages")

    pair_keys = ["from_camera", "to_camera"]
    flows = passages.groupBy(*pair_keys).agg(
        F.count("*").alias("passages"), F.count_distinct("device_id").alias("devices")
    )
    return flows.join(
        exact_percentiles(
            passages, pair_keys, "seconds", {"median_seconds": 0.5, "p90_seconds": 0.9}
        ),
        pair_keys,
    )


def summarise_speed_by_weather(
    vehicles: DataFrame, weather: DataFrame, max_age: timedelta = WEATHER_MAX_AGE
) -> DataFrame:
    """Aggregate speeds by hour of day and the weather condition the same device last reported within `max_age`."""
    key_columns = ["device_id", "timestamp"]
    condition = tidy("weather_condition")
    readings = vehicles.filter(in_range("speed")).select(*key_columns, "speed")
    is_known_condition = condition.isin([name.lower() for name in WEATHER_CONDITIONS])
    reports = weather.filter(is_known_condition).select(
        *key_columns, condition.alias("observed")
    )
    timeline = group_by_key_and_timestamp(readings, reports).agg(
        F.count("speed").alias("readings"),
        F.sum("speed").alias("speed_sum"),
        F.max("speed").alias("max_speed"),
        F.min("observed").alias("observed"),
    )
    return (
        forward_fill(timeline, max_age)
        .filter(F.col("readings") > 0)
        .groupBy(
            F.coalesce("observed", F.lit("unknown")).alias("weather_condition"),
            utc_hour("timestamp").alias("hour_of_day"),
        )
        .agg(
            F.sum("readings").alias("readings"),
            F.count_distinct("device_id").alias("devices"),
            (F.sum("speed_sum") / F.sum("readings")).alias("mean_speed"),
            F.max("max_speed").alias("max_speed"),
        )
    )


def congestion_by_cell_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic speed relative to free-flow speed for each grid cell and hour of day."""
    return compute_congestion(read_history(spark, data_dir, VEHICLE))


def camera_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flows and travel times between roadside cameras."""
    return compute_camera_travel_times(read_history(spark, data_dir, TRAFFIC))


def speed_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise driving speed by the weather that each vehicle last reported."""
    return summarise_speed_by_weather(
        read_history(spark, data_dir, VEHICLE), read_history(spark, data_dir, WEATHER)
    )
