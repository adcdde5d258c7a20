"""Prediction models for vehicle speed, trip duration and accident risk."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import EMERGENCY, VEHICLE, WEATHER
from kerbflow.functions.clock import HOUR, time_bucket, utc_hour
from kerbflow.functions.domains import WEATHER_MAX_AGE, is_moving, plausible, tidy
from kerbflow.functions.geo import distance_km, grid_cell, is_valid_position
from kerbflow.models import TRAINING_CUTOFF
from kerbflow.models.factors import FactorModel
from kerbflow.operators.asof import group_by_key_and_timestamp, forward_fill
from kerbflow.operators.positions import fixes, with_position
from kerbflow.operators.trips import extract_trip_endpoints
from kerbflow.sources.tables import read_history
from kerbflow.storage.scratch import materialize, new_scratch_path

TRIP_DURATION_RANGE = (timedelta(minutes=5), timedelta(minutes=180))

# Fit location and time first so they don't confound the device factor. The sparsest factor is fitted last.
SPEED_MODEL = FactorModel(
    {
        "street": ["street_lat", "street_lon"],
        "time_of_day": ["half_hour"],
        "device": ["device_id"],
        "local_rush": ["district_lat", "district_lon", "hour"],
    },
    prior=150.0,
    default_rate=25.0,
)
# Fit the device factor first so inflated trip durations from shared device IDs don't bias the other factors.
DURATION_MODEL = FactorModel(
    {
        "device": ["device_id"],
        "length": ["length_band"],
        "hour": ["hour"],
        "area": ["area_lat", "area_lon"],
    },
    prior=4000.0,
    default_rate=150.0,
    exposure="effort_km",
)
RISK_MODEL = FactorModel(
    {
        "rain": ["raining"],
        "speed": ["speed_band"],
        "area": ["area_lat", "area_lon"],
        "spot": ["spot_lat", "spot_lon"],
    },
    prior=4.0,
    default_rate=0.0,
)

_TICK_KEY = ["device_id", "timestamp"]
# Starting and parking overhead as an equivalent distance. Endpoints farther apart than the limit are GPS errors.
_TRIP_OVERHEAD_KM = 2.0
_TRIP_LIMIT_KM = 100.0


def build_speed_examples(vehicles: DataFrame) -> DataFrame:
    """Build SPEED_MODEL features from moving-vehicle readings, deduplicated by device and timestamp."""
    min_reading = F.min(F.struct("lat", "lon", "speed")).alias("least")
    readings = fixes(vehicles.filter(is_moving())).groupBy(*_TICK_KEY).agg(min_reading)
    return readings.select(*_TICK_KEY, "least.*").select(
        *_TICK_KEY,
        "speed",
        utc_hour("timestamp").alias("hour"),
        F.pmod(time_bucket("timestamp", HOUR / 2), 48).alias("half_hour"),
        *grid_cell(500, "street"),
        *grid_cell(20, "district"),
    )


def build_trip_examples(vehicles: DataFrame) -> DataFrame:
    """Build DURATION_MODEL features for trips within TRIP_DURATION_RANGE. All features are known at departure."""

    def get_endpoint(prefix: str) -> Column:
        return F.struct(
            F.col(f"{prefix}_lat").alias("lat"), F.col(f"{prefix}_lon").alias("lon")
        )

    trip_km = distance_km(get_endpoint("start"), get_endpoint("end"))
    valid_km = F.when(trip_km <= _TRIP_LIMIT_KM, trip_km)
    return (
        extract_trip_endpoints(vehicles)
        .filter(
            F.col("seconds").between(
                *(bound.total_seconds() for bound in TRIP_DURATION_RANGE)
            )
        )
        .withColumns(
            {
                axis: (F.col(f"start_{axis}") + F.col(f"end_{axis}")) / 2
                for axis in ("lat", "lon")
            }
        )
        .select(
            "device_id",
            "start_time",
            "seconds",
            (F.coalesce(valid_km, F.lit(0.0)) + _TRIP_OVERHEAD_KM).alias("effort_km"),
            F.floor(F.log2(valid_km + 1) * 2).alias("length_band"),
            utc_hour("start_time").alias("hour"),
            *grid_cell(25, "area"),
        )
    )


def build_risk_examples(
    vehicles: DataFrame, weather: DataFrame, reports: DataFrame
) -> DataFrame:
    """Build RISK_MODEL features per device and timestamp, labelled with whether an `accident` was reported."""
    readings = with_position(vehicles).select(
        *_TICK_KEY,
        F.lit(True).alias("is_tick"),
        plausible("speed").alias("speed"),
        F.when(is_valid_position(), F.struct("lat", "lon")).alias("position"),
    )
    is_accident = (F.col("type") == "Accident") & (F.col("status") == "Active")
    accidents = reports.filter(is_accident).select(
        *_TICK_KEY, F.lit(True).alias("accident")
    )
    is_raining = F.coalesce(
        tidy("weather_condition") == "rain", plausible("precipitation") > 0
    )
    timeline = group_by_key_and_timestamp(
        readings, accidents, weather.select(*_TICK_KEY, is_raining.alias("observed"))
    ).agg(
        F.max("is_tick").alias("is_tick"),
        (F.count("accident") > 0).alias("accident"),
        F.max("speed").alias("speed"),
        F.min("position").alias("position"),
        F.max("observed").alias("observed"),
    )
    ticks = forward_fill(timeline, WEATHER_MAX_AGE).filter("is_tick")
    return ticks.select(
        *_TICK_KEY,
        "accident",
        F.col("observed").alias("raining"),
        F.floor(F.col("speed") / 10).alias("speed_band"),
        *grid_cell(50, "area", "position.lat", "position.lon"),
        *grid_cell(200, "spot", "position.lat", "position.lon"),
    )


def backtest(
    model: FactorModel,
    examples: DataFrame,
    target: Column,
    time_col: str,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Fit and save a model on examples before the cutoff, then reload it to add `prediction` to the holdout set."""
    examples = materialize(examples, "examples")
    path = new_scratch_path(examples.sparkSession, "model")
    model.fit(
        examples.filter(F.col(time_col) < cutoff).withColumn("target", target),
        "target",
        path,
    )
    return model.predict(examples.filter(F.col(time_col) >= cutoff), path, "prediction")


def predict_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted speed of moving vehicles, given their location and time."""
    examples = build_speed_examples(read_history(spark, data_dir, VEHICLE))
    scored = backtest(SPEED_MODEL, examples, F.col("speed"), "timestamp")
    return scored.select(
        *_TICK_KEY, "speed", F.col("prediction").alias("predicted_speed")
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's actual duration and the duration predicted at departure."""
    examples = build_trip_examples(read_history(spark, data_dir, VEHICLE))
    scored = backtest(DURATION_MODEL, examples, F.col("seconds"), "start_time")
    return scored.select(
        "device_id",
        "start_time",
        "seconds",
        F.col("prediction").alias("predicted_seconds"),
    )


def score_accident_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of an accident report per device and timestamp from speed, location and weather."""
    examples = build_risk_examples(
        *(read_history(spark, data_dir, feed) for feed in (VEHICLE, WEATHER, EMERGENCY))
    )
    scored = backtest(RISK_MODEL, examples, F.col("accident").cast("int"), "timestamp")
    # Convert the predicted Poisson rate to the probability of at least one accident.
    return scored.select(
        *_TICK_KEY, "accident", (1 - F.exp(-F.col("prediction"))).alias("risk")
    )
