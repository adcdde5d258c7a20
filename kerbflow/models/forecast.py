"""Day-ahead forecast of hourly traffic volume per area."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.feeds import VEHICLE
from kerbflow.functions.clock import DAY, HOUR, floor_time, micros, utc_date, utc_hour
from kerbflow.functions.geo import grid_cell
from kerbflow.operators.positions import filter_valid_positions
from kerbflow.sources.tables import read_history
from kerbflow.storage.scratch import materialize

FORECAST_DAY = datetime(2025, 3, 9, tzinfo=UTC)
AREAS_PER_DEGREE = 20

_AREA_COLUMNS = ["area_lat", "area_lon"]
# At this many readings, an area's own hourly profile and the citywide profile are weighted equally.
_SEASONALITY_PRIOR_READINGS = 20_000


def forecast_volume(
    vehicles: DataFrame, day_start: datetime = FORECAST_DAY
) -> DataFrame:
    """Return the `forecast` and actual `readings` per known area and hour of the UTC day beginning at `day_start`.

    The forecast is the product of the typical citywide daily volume, the area's share of it, and the hour's share
    of the area's daily volume. It uses only rows before `day_start`, with no limit on the lookback.
    """
    positions = filter_valid_positions(
        vehicles.filter(F.col("timestamp") < day_start + DAY)
    )
    hourly = positions.groupBy(
        *grid_cell(AREAS_PER_DEGREE, "area"),
        floor_time("timestamp", HOUR).alias("hour_start"),
    )
    counts = materialize(hourly.agg(F.count("*").alias("readings")), "hourly-volume")

    is_historical = F.col("hour_start") < day_start
    effective_days, city_hourly_shares = _effective_days_and_hourly_shares(
        counts.filter(is_historical)
    )

    area_hour_counts = counts.groupBy(
        *_AREA_COLUMNS, utc_hour("hour_start").alias("hour")
    ).agg(
        F.sum(F.when(is_historical, F.col("readings"))).alias("earlier"),
        F.sum(F.when(~is_historical, F.col("readings"))).alias("readings"),
    )
    areas = counts.filter(is_historical).select(*_AREA_COLUMNS).distinct()
    area_hours = areas.select(
        "*", F.posexplode(F.lit(city_hourly_shares)).alias("hour", "city_share")
    )

    area_total = F.sum("earlier").over(Window.partitionBy(*_AREA_COLUMNS))
    hour_share = (
        F.col("earlier") + _SEASONALITY_PRIOR_READINGS * F.col("city_share")
    ) / (area_total + _SEASONALITY_PRIOR_READINGS)
    return (
        area_hours.join(area_hour_counts, [*_AREA_COLUMNS, "hour"], "left")
        .fillna(0, ["earlier", "readings"])
        .select(
            *_AREA_COLUMNS,
            F.timestamp_micros(
                F.unix_micros(F.lit(day_start)) + F.col("hour") * micros(HOUR)
            ).alias("hour_start"),
            "readings",
            (area_total / effective_days * hour_share).alias("forecast"),
        )
    )


def _effective_days_and_hourly_shares(counts: DataFrame) -> tuple[float, list[float]]:
    """Return the effective number of days in `counts` and each hour's share of the citywide daily volume.

    Days are weighted by volume, so a few rows misdated by faulty device clocks don't inflate the day count.
    """
    by_hour = [
        F.sum(F.when(utc_hour("hour_start") == hour, F.col("readings"))).alias(
            f"h{hour}"
        )
        for hour in range(24)
    ]
    daily = counts.groupBy(utc_date("hour_start")).agg(
        F.sum("readings").alias("total"), *by_hour
    )
    sum_squares, *hourly_totals = (
        daily.agg(F.sum(F.pow("total", 2)), *(F.sum(f"h{hour}") for hour in range(24)))
        .fillna(0)
        .first()
    )
    total = sum(hourly_totals)
    if not total:
        return 1.0, [0.0] * 24
    return total**2 / sum_squares, [readings / total for readings in hourly_totals]


def forecast_area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one day of forecast and actual hourly traffic volume for every area of the city."""
    return forecast_volume(read_history(spark, data_dir, VEHICLE))
