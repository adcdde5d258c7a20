"""Geospatial expressions for coordinates, grid cells, distances and arrival detection."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
METRES_PER_DEGREE = EARTH_RADIUS_KM * 1000 * math.pi / 180

# Resolution of the reporting grid; a cell is about a kilometre across.
CELLS_PER_DEGREE = 100
CELL_COLUMNS = ["cell_lat", "cell_lon"]

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_ELEMENT_PATTERN = (
    rf"(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|null){_WHITESPACE_PATTERN}"
)
_GENERAL_ARRAY_PATTERN = rf"{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?:{_ELEMENT_PATTERN}(?:,{_WHITESPACE_PATTERN}{_ELEMENT_PATTERN})*+)?\]{_WHITESPACE_PATTERN}"
# Fast path: nearly every location has this form, which matches three times as fast.
_COORDINATE_PAIR_PATTERN = r"\[-?+[1-9]\d*+\.\d++,-?+[1-9]\d*+\.\d++\]"
_NUMBER_ARRAY_PATTERN = rf"\A(?:{_COORDINATE_PAIR_PATTERN}|{_GENERAL_ARRAY_PATTERN})\z"


def is_number_array(location: Column) -> Column:
    """Check whether the string is a JSON array containing only numbers and nulls."""
    return location.rlike(_NUMBER_ARRAY_PATTERN)


def parse_coordinates(location: Column) -> Column:
    """Parse a location's first two elements as doubles; null unless it is a JSON array of only numbers and nulls.

    `from_json` would be slower, and would accept quoted "NaN" and trailing text after the array.
    """
    # Replace the closing bracket with a comma so that every element is comma-terminated.
    first_two = F.substring_index(F.replace(location, F.lit("]"), F.lit(",")), ",", 2)
    first = F.substring_index(
        F.substring_index(F.substring_index(location, ",", 1), "[", -1), "]", 1
    )
    second = F.substring_index(first_two, ",", -1)
    return F.when(
        is_number_array(location),
        F.array(first.try_cast("double"), second.try_cast("double")),
    )


def is_valid_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Check whether latitude and longitude are within their valid ranges. Never null."""
    return F.coalesce(
        F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False)
    )


def grid_cell(
    cells_per_degree: int = CELLS_PER_DEGREE,
    name: str = "cell",
    lat: str = "lat",
    lon: str = "lon",
) -> list[Column]:
    """Return the position's grid cell indices as columns `<name>_lat` and `<name>_lon`."""
    axes = {"lat": lat, "lon": lon}
    return [
        F.floor(F.col(column) * cells_per_degree).cast("int").alias(f"{name}_{axis}")
        for axis, column in axes.items()
    ]


def distance_km(origin: Column, point: Column) -> Column:
    """Compute the great-circle (haversine) distance between two structs with `lat` and `lon` fields."""
    sin_half_dlat = F.sin(F.radians(point["lat"] - origin["lat"]) / 2)
    sin_half_dlon = F.sin(F.radians(point["lon"] - origin["lon"]) / 2)
    cos_lat_product = F.cos(F.radians(origin["lat"])) * F.cos(F.radians(point["lat"]))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    # For antipodal points, rounding can push the asin argument just above 1, which yields NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(F.sqrt(haversine)), F.pi() / 2)


def offset_metres(origin: Column, point: Column) -> Column:
    """Return a struct of a nearby point's `north` and `east` offsets from the origin, using a planar approximation."""
    north = (point["lat"] - origin["lat"]) * METRES_PER_DEGREE
    east = (
        (point["lon"] - origin["lon"])
        * METRES_PER_DEGREE
        * F.cos(F.radians(origin["lat"]))
    )
    return F.struct(north.alias("north"), east.alias("east"))


@dataclass(frozen=True)
class Destination:
    """Arrival threshold: a journey ends at the first position with latitude >= `lat` and longitude >= `lon`."""

    lat: float
    lon: float

    def reached(self, lat: str = "lat", lon: str = "lon") -> Column:
        """Check for arrival. Never null; false for NaN, which Spark otherwise orders above every number."""
        meets_threshold = (F.col(lat) >= self.lat) & (F.col(lon) >= self.lon)
        return F.coalesce(meets_threshold & ~F.isnan(lat) & ~F.isnan(lon), F.lit(False))


# Latitude and longitude of the fleet's default destination.
DESTINATION = Destination(15.5980, 107.8584)
