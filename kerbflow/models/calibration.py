"""Calibrate on-board weather sensors against each other.

Vehicles in the same grid cell and hour measure the same weather, so a device's residuals against its peers
over time give its bias and drift. Readings are averaged to one value per device, cell and hour, regardless
of record count, and corrections are shrunk towards zero according to their statistical significance.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import WEATHER
from kerbflow.functions.clock import DAY, HOUR, micros, time_bucket
from kerbflow.functions.domains import VALID_RANGES, in_range, plausible
from kerbflow.functions.expressions import clamp
from kerbflow.functions.geo import CELL_COLUMNS, grid_cell
from kerbflow.operators.lookups import lookup_join
from kerbflow.operators.positions import fixes
from kerbflow.sources.tables import read_history
from kerbflow.storage.scratch import (
    materialize,
    materialize_if_large,
    new_scratch_path,
    save,
)

# Grid resolution used to find each sensor's peers. Air quality varies from street to street; weather doesn't.
# Precipitation is not calibrated: it is mostly zero, and an offset would introduce spurious rainfall.
PEER_CELLS_PER_DEGREE = {
    "temperature": 20,
    "wind_speed": 20,
    "humidity": 20,
    "air_quality_index": 50,
}
SENSORS = tuple(PEER_CELLS_PER_DEGREE)
MIN_COMPARISONS = 3
MIN_DRIFT_COMPARISONS = 8

# Estimates within this many standard errors of zero are treated as noise.
_SIGNIFICANCE_THRESHOLD = 3
_SENSOR_KEY = ["device_id", "sensor"]


def fit_calibration(weather: DataFrame) -> DataFrame:
    """Fit a linear error model for each device and `sensor` with enough `comparisons`.

    The error equals `bias` at `centre_day` and changes by `drift_per_day` between `first_day` and `last_day`,
    in days since the epoch. A second pass compares against peer readings corrected by the first, so that a
    faulty sensor doesn't bias its neighbours' estimates.
    """
    visits = materialize(_aggregate_cell_visits(weather), "sensor-visits")
    first_pass = _fit_errors(visits.withColumn("vote", F.col("value")))
    faulty_sensors = first_pass.filter(
        (F.col("bias") != 0) | (F.col("drift_per_day") != 0)
    )
    error_models = materialize(
        faulty_sensors.select(*_SENSOR_KEY, F.struct("*").alias("line")),
        "sensor-errors",
    )
    corrected_value = F.col("value") - _predict_error(F.col("line"), F.col("day"))
    return _fit_errors(
        lookup_join(visits, error_models, _SENSOR_KEY).withColumn(
            "vote", corrected_value
        )
    )


def apply_calibration(weather: DataFrame, calibration: DataFrame) -> DataFrame:
    """Return all weather records with their in-range readings corrected.

    Adds `raw_<sensor>`, plus `<sensor>_bias` and `<sensor>_drift_per_day`, which are null where no model was fitted.
    """
    model_columns = [
        F.max(F.when(F.col("sensor") == name, F.struct("*"))).alias(f"{name}_line")
        for name in SENSORS
    ]
    joined = lookup_join(
        weather, calibration.groupBy("device_id").agg(*model_columns), ["device_id"]
    )

    def correct_reading(name: str) -> Column:
        value = clamp(
            F.col(name) - _predict_error(F.col(f"{name}_line"), _epoch_days()),
            *VALID_RANGES[name],
        )
        return F.when(in_range(name), value).otherwise(F.col(name)).alias(name)

    sensor_terms = product(SENSORS, ("bias", "drift_per_day"))
    return joined.select(
        *(
            correct_reading(name) if name in SENSORS else name
            for name in weather.columns
        ),
        *(F.col(name).alias(f"raw_{name}") for name in SENSORS),
        *(
            F.col(f"{name}_line")[term].alias(f"{name}_{term}")
            for name, term in sensor_terms
        ),
    )


def _epoch_days() -> Column:
    return F.unix_micros("timestamp") / micros(DAY)


def _aggregate_cell_visits(weather: DataFrame) -> DataFrame:
    readings = [
        F.struct(
            F.lit(name).alias("sensor"),
            *grid_cell(cells_per_degree),
            plausible(name).cast("double").alias("value"),
        )
        for name, cells_per_degree in PEER_CELLS_PER_DEGREE.items()
    ]
    return (
        fixes(weather)
        .select("device_id", "timestamp", F.inline(F.array(*readings)))
        .filter(F.isnotnull("value"))
        .groupBy(
            *_SENSOR_KEY, *CELL_COLUMNS, time_bucket("timestamp", HOUR).alias("hour")
        )
        .agg(F.avg(_epoch_days()).alias("day"), F.avg("value").alias("value"))
    )


def _regress_peer_residuals(visits: DataFrame) -> DataFrame:
    """Fit a least-squares trend per device and sensor to its residuals against the mean peer reading (`vote`)."""
    peer_key = ["sensor", *CELL_COLUMNS, "hour"]
    peer_groups = visits.groupBy(*peer_key).agg(
        F.sum("vote").alias("votes"), (F.count("*") - 1).alias("peers")
    )
    residual = F.col("value") - (F.col("votes") - F.col("vote")) / F.col("peers")
    day = F.col("day")
    explained_sum_squares = F.coalesce(
        F.regr_slope(residual, day) * F.regr_sxy(residual, day), F.lit(0.0)
    )
    return (
        lookup_join(
            visits,
            materialize_if_large(peer_groups.filter(F.col("peers") > 0), "scenes"),
            peer_key,
            "inner",
        )
        .groupBy(*_SENSOR_KEY)
        .agg(
            F.count("*").alias("comparisons"),
            F.min(day).alias("first_day"),
            F.avg(day).alias("centre_day"),
            F.max(day).alias("last_day"),
            F.avg(residual).alias("mean"),
            F.regr_slope(residual, day).alias("slope"),
            F.regr_sxx(residual, day).alias("time_spread"),
            F.try_divide(
                F.regr_syy(residual, day) - explained_sum_squares, F.count("*") - 2
            ).alias("scatter"),
        )
        .filter(F.col("comparisons") >= MIN_COMPARISONS)
    )


def _fit_errors(visits: DataFrame) -> DataFrame:
    fits = materialize(_regress_peer_residuals(visits), "sensor-fits")
    baselines = fits.groupBy("sensor").agg(
        F.percentile_approx("mean", 0.5).alias("usual_mean"),
        F.percentile_approx("slope", 0.5).alias("usual_slope"),
        F.avg("scatter").alias("usual_scatter"),
    )
    # Peer comparisons only give relative errors. Most devices are accurate, so use the median as the baseline.
    bias = F.col("mean") - F.col("usual_mean")
    drift = F.col("slope") - F.col("usual_slope")
    # A small sample can have low variance by chance, so floor it at the average for the sensor type.
    noise_variance = F.greatest("scatter", "usual_scatter")
    # A trend within a single day reflects the vehicle's route more than sensor drift.
    can_estimate_drift = (F.col("last_day") - F.col("first_day") >= 1) & (
        F.col("comparisons") >= MIN_DRIFT_COMPARISONS
    )
    return fits.join(F.broadcast(baselines.limit(len(SENSORS))), "sensor").select(
        *_SENSOR_KEY,
        "comparisons",
        "first_day",
        "centre_day",
        "last_day",
        _shrink_estimate(bias, noise_variance / F.col("comparisons")).alias("bias"),
        _shrink_estimate(
            F.when(can_estimate_drift, drift),
            F.try_divide(noise_variance, "time_spread"),
        ).alias("drift_per_day"),
    )


def _shrink_estimate(estimate: Column, variance: Column) -> Column:
    """Return zero for an insignificant estimate, smoothly approaching its full value as significance increases."""
    threshold = _SIGNIFICANCE_THRESHOLD**2 * F.greatest(variance, F.lit(0.0))
    return F.when(
        F.pow(estimate, 2) > threshold, estimate - threshold / estimate
    ).otherwise(0.0)


def _predict_error(model: Column, day: Column) -> Column:
    """Evaluate the error model at `day`, clamped to the fitted range to avoid extrapolating from bad timestamps."""
    clamped_day = clamp(
        F.coalesce(day, model["centre_day"]), model["first_day"], model["last_day"]
    )
    return F.coalesce(
        model["bias"] + model["drift_per_day"] * (clamped_day - model["centre_day"]),
        F.lit(0.0),
    )


def calibrate_weather_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each device's sensor bias and drift, then write the corrected weather records."""
    output_dir = new_scratch_path(spark, "calibrated-weather")
    weather = read_history(spark, data_dir, WEATHER)
    calibration = save(fit_calibration(weather), f"{output_dir}/calibration")
    return save(apply_calibration(weather, calibration), f"{output_dir}/weather")
