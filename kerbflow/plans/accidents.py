"""Accident hotspots and accident rates by weather condition."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import EMERGENCY, VEHICLE, WEATHER
from kerbflow.functions.clock import HOUR, floor_time, utc_hour
from kerbflow.functions.geo import CELL_COLUMNS, grid_cell
from kerbflow.operators.components import with_region
from kerbflow.operators.positions import filter_valid_positions
from kerbflow.plans.incidents import locate_incidents
from kerbflow.sources.tables import read_history
from kerbflow.storage.scratch import materialize

WEATHER_CELLS_PER_DEGREE = 10
HOTSPOT_CELLS_PER_DEGREE = 200
HOTSPOT_FACTOR = 1.5


def compute_rate_by_weather(
    accidents: DataFrame, vehicles: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute accidents per thousand vehicle readings, by hour of day and the prevailing weather per cell and hour.

    The three feeds are unioned and counted per grid cell and hour in a single aggregation to avoid joins.
    """

    def tag_records(df: DataFrame, tag: Column) -> DataFrame:
        hour = floor_time("timestamp", HOUR).alias("hour_start")
        return df.filter(F.isnotnull("timestamp")).select(
            hour, *grid_cell(WEATHER_CELLS_PER_DEGREE), tag.alias("tag")
        )

    def count_tag(tag: str) -> Column:
        return F.count_if(F.col("tag") == tag)

    valid_weather = filter_valid_positions(
        weather.filter(F.isnotnull("weather_condition"))
    )
    tagged_feeds = [
        tag_records(accidents, F.lit("accident")),
        tag_records(filter_valid_positions(vehicles), F.lit("reading")),
        tag_records(
            valid_weather,
            F.when(F.col("weather_condition") == "Rain", "wet").otherwise("dry"),
        ),
    ]
    prevailing = (
        F.when(count_tag("wet") > count_tag("dry"), "wet")
        .when(count_tag("dry") > 0, "dry")
        .otherwise("unknown")
    )
    hourly_counts = (
        reduce(DataFrame.unionByName, tagged_feeds)
        .groupBy("hour_start", *CELL_COLUMNS)
        .agg(
            prevailing.alias("weather"),
            count_tag("accident").alias("accidents"),
            count_tag("reading").alias("readings"),
        )
    )
    return (
        hourly_counts.filter(F.col("accidents") + F.col("readings") > 0)
        .groupBy("weather", utc_hour("hour_start").alias("hour_of_day"))
        .agg(F.sum("accidents").alias("accidents"), F.sum("readings").alias("readings"))
        .withColumn("per_thousand", F.try_divide(1000 * F.col("accidents"), "readings"))
    )


def find_hotspots(accidents: DataFrame, factor: float = HOTSPOT_FACTOR) -> DataFrame:
    """Return cells with at least `factor` times the mean accident count, grouped into connected components."""
    accident_counts = accidents.groupBy(*grid_cell(HOTSPOT_CELLS_PER_DEGREE)).agg(
        F.count("*").alias("accidents")
    )
    cells = materialize(accident_counts, "accident-cells")
    cell_count, total_accidents = cells.agg(
        F.count("*"), F.coalesce(F.sum("accidents"), F.lit(0))
    ).first()
    hotspot_cells = cells.filter(
        F.col("accidents") * cell_count >= factor * total_accidents
    )

    labelled_cells = with_region(hotspot_cells, CELL_COLUMNS)
    hotspots = labelled_cells.groupBy("component").agg(
        F.min("cell_lat").alias("hotspot_lat"),
        F.min_by("cell_lon", F.struct(*CELL_COLUMNS)).alias("hotspot_lon"),
        F.count("*").alias("hotspot_cells"),
        F.sum("accidents").alias("hotspot_accidents"),
    )
    return labelled_cells.join(hotspots, "component").drop("component")


def _read_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return locate_incidents(read_history(spark, data_dir, EMERGENCY), ["Accident"])


def accident_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accident rates relative to traffic volume in wet and dry conditions."""
    vehicles = read_history(spark, data_dir, VEHICLE)
    weather = read_history(spark, data_dir, WEATHER)
    return compute_rate_by_weather(_read_accidents(spark, data_dir), vehicles, weather)


def accident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous stretches of road with high accident counts."""
    return find_hotspots(_read_accidents(spark, data_dir))
