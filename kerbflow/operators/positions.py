"""Operators for parsing `location` into coordinates, building tracks and expanding to nearby grid cells."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kerbflow.functions.expressions import evaluate_once, all_not_null
from kerbflow.functions.geo import parse_coordinates, is_valid_position


def with_position(records: DataFrame) -> DataFrame:
    """Add `lat` and `lon` from `location` (a string in landed tables, an array in ticks), null if unavailable."""
    if isinstance(records.schema["location"].dataType, ArrayType):
        coordinates = F.col("location")
    else:
        coordinates = evaluate_once(parse_coordinates(F.col("location")))
    position = {"lat": F.get("_numbers", 0), "lon": F.get("_numbers", 1)}
    return (
        records.withColumn("_numbers", coordinates)
        .withColumns(position)
        .drop("_numbers")
    )


def filter_valid_positions(records: DataFrame) -> DataFrame:
    """Add `lat` and `lon` and keep only records with a valid position."""
    return with_position(records).filter(is_valid_position())


def fixes(vehicles: DataFrame) -> DataFrame:
    """Return GPS fixes: records with a non-null `device_id` and `timestamp` and a valid position."""
    return filter_valid_positions(
        vehicles.filter(all_not_null("device_id", "timestamp"))
    )


def track_points(vehicles: DataFrame) -> DataFrame:
    """Deduplicate fixes by device and timestamp, keeping the smallest (`lat`, `lon`) so the result is deterministic."""
    deduplicated = (
        fixes(vehicles)
        .groupBy("device_id", "timestamp")
        .agg(F.min(F.struct("lat", "lon")).alias("least"))
    )
    return deduplicated.select("device_id", "timestamp", "least.*")


def explode_to_nearby_cells(cells: DataFrame, radius: float) -> DataFrame:
    """Explode each row to every grid cell within `radius` cells of its own, adding `squared_distance`."""
    span = range(-int(radius), int(radius) + 1)
    offsets = [
        [dlat, dlon]
        for dlat, dlon in product(span, span)
        if dlat**2 + dlon**2 <= radius**2
    ]
    dlat, dlon = F.col("_step")[0], F.col("_step")[1]
    neighbour_columns = {
        "cell_lat": F.col("cell_lat") + dlat,
        "cell_lon": F.col("cell_lon") + dlon,
        "squared_distance": dlat * dlat + dlon * dlon,
    }
    return (
        cells.withColumn("_step", F.explode(F.lit(offsets)))
        .withColumns(neighbour_columns)
        .drop("_step")
    )
