"""Gridded weather and air quality from vehicle-mounted sensors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.feeds import WEATHER
from kerbflow.functions.clock import HOUR, floor_time, time_bucket, utc_date
from kerbflow.functions.domains import WEATHER_CONDITIONS, in_range, plausible
from kerbflow.functions.geo import CELL_COLUMNS, grid_cell
from kerbflow.operators.positions import filter_valid_positions, explode_to_nearby_cells
from kerbflow.sources.tables import read_history

AIR_QUALITY_WINDOW_HOURS = 8
AIR_QUALITY_RADIUS_CELLS = 3


def aggregate_hourly_weather(weather: DataFrame) -> DataFrame:
    """Aggregate plausible measurements per grid cell and hour, with a rolling eight-hour air quality mean."""
    aqi = plausible("air_quality_index")
    hourly_stats = (
        filter_valid_positions(weather.filter(F.isnotnull("timestamp")))
        .groupBy(*grid_cell(), floor_time("timestamp", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("readings"),
            F.avg(plausible("temperature")).alias("mean_temperature"),
            F.avg(plausible("precipitation")).alias("mean_precipitation"),
            F.max(plausible("wind_speed")).alias("max_wind_speed"),
            F.avg(plausible("humidity")).alias("mean_humidity"),
            F.sum(aqi).alias("aqi_sum"),
            F.count(aqi).alias("aqi_count"),
            _most_frequent_condition().alias("condition"),
        )
    )
    rolling_window = (
        Window.partitionBy(*CELL_COLUMNS)
        .orderBy(time_bucket("hour_start", HOUR))
        .rangeBetween(1 - AIR_QUALITY_WINDOW_HOURS, 0)
    )
    return hourly_stats.withColumns(
        {
            "mean_aqi": F.try_divide("aqi_sum", "aqi_count"),
            "mean_aqi_8h": F.try_divide(
                F.sum("aqi_sum").over(rolling_window),
                F.sum("aqi_count").over(rolling_window),
            ),
            "weather_condition": F.col("condition"),
        }
    ).drop("aqi_sum", "aqi_count", "condition")


def _most_frequent_condition() -> Column:
    """Return an aggregate expression for the most frequent known condition, breaking ties alphabetically."""
    negated_counts = [
        F.struct(
            (-F.count_if(F.col("weather_condition") == name)).alias("rarity"),
            F.lit(name).alias("name"),
        )
        for name in WEATHER_CONDITIONS
    ]
    most_frequent = F.least(*negated_counts)
    return F.when(most_frequent["rarity"] < 0, most_frequent["name"])


def interpolate_air_quality(
    weather: DataFrame, radius_cells: int = AIR_QUALITY_RADIUS_CELLS
) -> DataFrame:
    """Compute daily air quality per grid cell, interpolating unvisited cells from those measured within `radius_cells`.

    Each measured cell's mean is exploded to nearby cells and weighted by inverse squared distance, which
    avoids a join.
    """
    measured_cells = (
        filter_valid_positions(
            weather.filter(F.isnotnull("timestamp") & in_range("air_quality_index"))
        )
        .groupBy(utc_date("timestamp").alias("day"), *grid_cell())
        .agg(F.count("*").alias("readings"), F.avg("air_quality_index").alias("aqi"))
    )
    is_source_cell = F.col("squared_distance") == 0
    weight = F.try_divide(F.lit(1), "squared_distance")
    interpolated_aqi = F.sum(F.col("aqi") * weight) / F.sum(weight)
    return (
        explode_to_nearby_cells(measured_cells, radius_cells)
        .groupBy("day", *CELL_COLUMNS)
        .agg(
            F.sum(F.when(is_source_cell, F.col("readings")).otherwise(0)).alias(
                "readings"
            ),
            F.coalesce(
                F.max(F.when(is_source_cell, F.col("aqi"))), interpolated_aqi
            ).alias("aqi"),
        )
    )


def weather_by_cell_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly weather per grid cell, with a rolling eight-hour air quality mean."""
    return aggregate_hourly_weather(read_history(spark, data_dir, WEATHER))


def air_quality_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily air quality map covering visited cells and the cells near them."""
    return interpolate_air_quality(read_history(spark, data_dir, WEATHER))
