"""Tests for model accuracy on the holdout set, data leakage and degenerate inputs."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.feeds import EMERGENCY, VEHICLE, WEATHER
from kerbflow.functions.domains import REPORT_TYPES, WEATHER_CONDITIONS
from kerbflow.functions.clock import shifted
from kerbflow.models import (
    TRAINING_CUTOFF,
    calibration,
    classifiers,
    clusters,
    driving,
    forecast,
)
from kerbflow.sources.tables import read_history
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    to_pandas,
    query_rows,
    records,
    collect_rows,
)

CUTOFF = "TIMESTAMPTZ '2025-03-08 00:00:00+00'"
BEFORE_CUTOFF = TRAINING_CUTOFF - timedelta(days=1)


@pytest.fixture(params=["large_sample", "awkward"])
def tables(request):
    """Return the data directory and whether to check accuracy. The `awkward` tables are noise by design."""
    return request.getfixturevalue(request.param), request.param == "large_sample"


def test_speed_predictions(spark, tables):
    data_dir, check_accuracy = tables
    readings = query_rows(
        """-- uses: history
        SELECT DISTINCT ON (device_id, timestamp) device_id, timestamp, speed FROM history
        WHERE feed = 'vehicle' AND valid AND device_id IS NOT NULL AND timestamp IS NOT NULL AND speed BETWEEN 1 AND 250
        ORDER BY device_id, timestamp, lat, lon, speed""",
        data_dir,
    )
    result = driving.predict_speed(spark, data_dir)
    assert_same_rows(
        result.drop("predicted_speed"),
        [row for row in readings if row[1] >= TRAINING_CUTOFF],
    )

    scored = to_pandas(result)
    baseline = np.mean([row[2] for row in readings if row[1] < TRAINING_CUTOFF])
    assert scored.predicted_speed.between(0, np.inf, inclusive="left").all()
    if check_accuracy:
        assert (scored.predicted_speed - scored.speed).abs().mean() < 0.8 * (
            baseline - scored.speed
        ).abs().mean()


def test_holdout_speeds_do_not_leak_into_predictions(spark, sample):
    def predict(vehicles):
        scored = driving.backtest(
            driving.SPEED_MODEL,
            driving.build_speed_examples(vehicles),
            F.col("speed"),
            "timestamp",
        )
        return scored.select("device_id", "timestamp", "prediction")

    vehicles = read_history(spark, sample, VEHICLE)
    perturbed_speed = F.when(
        F.col("timestamp") >= TRAINING_CUTOFF, 251 - F.col("speed")
    ).otherwise(F.col("speed"))
    assert_same_rows(
        predict(vehicles.withColumn("speed", perturbed_speed)), predict(vehicles)
    )


def test_trip_duration_predictions(spark, tables):
    data_dir, check_accuracy = tables
    trips = query_rows(
        """-- uses: trips
        SELECT device_id, start_time, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS seconds
        FROM trips WHERE seconds BETWEEN 300 AND 10800""",
        data_dir,
    )
    result = driving.predict_trip_duration(spark, data_dir)
    assert_same_rows(
        result.drop("predicted_seconds"),
        [row for row in trips if row[1] >= TRAINING_CUTOFF],
    )

    scored = to_pandas(result)
    baseline = np.median([row[2] for row in trips if row[1] < TRAINING_CUTOFF])
    assert scored.predicted_seconds.between(0, np.inf, inclusive="neither").all()
    if check_accuracy:
        assert (scored.predicted_seconds - scored.seconds).abs().mean() < 0.75 * (
            baseline - scored.seconds
        ).abs().mean()


def test_accident_risk(spark, tables):
    data_dir, check_accuracy = tables
    holdout_sql = f"""
        SELECT device_id, timestamp, coalesce(bool_or(type = 'Accident' AND status = 'Active'), false)
        FROM vehicle_history LEFT JOIN emergency_history USING (device_id, timestamp)
        WHERE device_id IS NOT NULL AND timestamp >= {CUTOFF} GROUP BY ALL"""
    result = driving.score_accident_risk(spark, data_dir)
    assert_same_rows(result.drop("risk"), query_rows(holdout_sql, data_dir))

    scored = to_pandas(result)
    assert scored.risk.between(0, 1).all()
    if check_accuracy:
        num_positives = scored.accident.sum()
        num_negatives = (~scored.accident).sum()
        area_under_roc = (
            scored.risk.rank()[scored.accident].mean() - (num_positives + 1) / 2
        ) / num_negatives
        assert area_under_roc > 0.65


def test_traffic_forecast(spark, tables):
    data_dir, check_accuracy = tables
    hourly_counts_sql = """-- uses: history
        SELECT floor(lat * 20)::INT, floor(lon * 20)::INT, date_trunc('hour', timestamp), count(*)
        FROM history WHERE feed = 'vehicle' AND valid AND timestamp IS NOT NULL GROUP BY ALL"""
    counts = {row[:3]: row[3] for row in query_rows(hourly_counts_sql, data_dir)}
    areas = {key[:2] for key in counts if key[2] < forecast.FORECAST_DAY}
    area_hours = [
        (*area, forecast.FORECAST_DAY + timedelta(hours=hour))
        for area in areas
        for hour in range(24)
    ]
    actual = collect_rows(forecast.forecast_area_traffic(spark, data_dir))

    assert_same_rows(
        [row[:4] for row in actual], [(*key, counts.get(key, 0)) for key in area_hours]
    )
    assert all(0 <= row[4] < np.inf for row in actual)
    if check_accuracy:
        model_sse = sum(
            (predicted - readings) ** 2 for *_, readings, predicted in actual
        )
        baseline_sse = sum(
            (counts.get((*area, hour - timedelta(days=1)), 0) - n) ** 2
            for *area, hour, n, _ in actual
        )
        assert model_sse < 0.85 * baseline_sse


def test_forecast_day_data_does_not_leak_into_forecast(spark, sample):
    vehicles = read_history(spark, sample, VEHICLE)
    train_df = vehicles.where(F.col("timestamp") < forecast.FORECAST_DAY)
    assert_same_rows(
        *(forecast.forecast_volume(df).drop("readings") for df in (vehicles, train_df))
    )


def test_forecast_is_unchanged_when_history_shifts_back_whole_weeks(spark, sample):
    train_df = read_history(spark, sample, VEHICLE).where(
        F.col("timestamp") < forecast.FORECAST_DAY
    )
    shifted_df = train_df.withColumn(
        "timestamp", shifted("timestamp", timedelta(days=-35))
    )
    expected, actual = (forecast.forecast_volume(df) for df in (train_df, shifted_df))
    assert_same_rows(actual, expected)
    assert (
        actual.groupBy("area_lat", "area_lon")
        .agg(F.sum("forecast").alias("day"))
        .where("day = 0")
        .isEmpty()
    )


def test_weather_conditions(spark, tables):
    data_dir, check_accuracy = tables
    holdout_sql = f"""
        SELECT id, timestamp, if(weather_condition IN ('Sunny', 'Cloudy', 'Rain'), weather_condition, NULL) AS label
        FROM weather_history WHERE (label IS NOT NULL AND timestamp < {CUTOFF}) IS NOT true"""
    actual = collect_rows(classifiers.infer_weather_condition(spark, data_dir))
    assert_same_rows([row[:3] for row in actual], query_rows(holdout_sql, data_dir))
    assert {row[3] for row in actual} <= set(WEATHER_CONDITIONS)
    if check_accuracy:
        assert (
            np.mean([label == predicted for *_, label, predicted in actual if label])
            > 0.8
        )


def test_incident_types(spark, tables):
    data_dir, check_accuracy = tables
    holdout_sql = f"""
        SELECT incident_id, if(type IN {REPORT_TYPES}, type, NULL) AS label FROM emergency_history
        WHERE incident_id IS NOT NULL AND timestamp IS NOT NULL AND description IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY timestamp, description, type NULLS LAST) = 1
            AND (label IS NULL OR timestamp >= {CUTOFF})"""
    actual = collect_rows(classifiers.classify_incident_type(spark, data_dir))
    assert_same_rows([row[:2] for row in actual], query_rows(holdout_sql, data_dir))
    assert {row[2] for row in actual} <= set(REPORT_TYPES)
    if check_accuracy:
        assert (
            np.mean([label == predicted for _, label, predicted in actual if label])
            > 0.75
        )


def test_incident_classifier_ignores_case_and_handles_unseen_text(spark):
    # These descriptions are synthetic test data.
    examples = [("smoke from the bonnet", "Fire"), ("passenger fainted", "Medical")]
    rows = [
        {
            "incident_id": text,
            "timestamp": BEFORE_CUTOFF,
            "description": text,
            "type": label,
        }
        for text, label in examples
    ]
    rows += [
        {"incident_id": text, "timestamp": at(), "description": text}
        for text in ("SMOKE!", "Fainted", "", "zzz")
    ]
    classified = classifiers.classify_reports(records(spark, EMERGENCY, rows))
    predicted = dict(collect_rows(classified.select("incident_id", "predicted")))
    assert (predicted["SMOKE!"], predicted["Fainted"]) == ("Fire", "Medical")
    assert {predicted[""], predicted["zzz"]} <= {"Fire", "Medical"}


def assert_converged(features, labels, k):
    assert sorted(set(labels)) == list(range(k))
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(k)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert (
        distances[np.arange(len(labels)), labels] <= distances.min(axis=1) + 1e-12
    ).mean() >= 0.99
    assert centroids.round(9).tolist() == sorted(centroids.round(9).tolist())
    return centroids


def test_driving_styles(spark, tables):
    profiles_sql = """
        SELECT device_id, avg(speed), stddev_pop(speed), avg((speed > 40)::INT) FROM vehicle_history
        WHERE device_id IS NOT NULL AND speed BETWEEN 1 AND 250 GROUP BY ALL HAVING count(*) >= 20"""
    result = clusters.cluster_driving_styles(spark, tables[0])
    assert_same_rows(result.drop("style"), query_rows(profiles_sql, tables[0]))
    styles = to_pandas(result)
    features = styles[["mean_speed", "speed_stddev", "fast_share"]].to_numpy()
    assert_converged(
        (features - features.mean(axis=0)) / features.std(axis=0),
        styles["style"].to_numpy(),
        3,
    )


def test_standby_sites(spark, tables):
    incidents_sql = """-- uses: incidents
        SELECT incident_id, lat, lon FROM incidents WHERE lat BETWEEN 15 AND 16 AND lon BETWEEN 107 AND 108.5"""
    result = clusters.place_standby_sites(spark, tables[0])
    assert_same_rows(
        result.select("incident_id", "lat", "lon"), query_rows(incidents_sql, tables[0])
    )
    sites = to_pandas(result)
    centroids = assert_converged(
        sites[["lat", "lon"]].to_numpy(), sites.site.to_numpy(), 8
    )
    assert sites[["site_lat", "site_lon"]].to_numpy() == pytest.approx(
        centroids[sites.site], rel=1e-12
    )


@pytest.mark.parametrize(
    "values", [[0.1] * 9, [0.1, 0.1, 0.7], [0.0] * 3000 + [1e-9, 2e-9, 3e-9, 5.0]]
)
def test_k_means_leaves_no_cluster_empty(spark, values):
    clustered = to_pandas(
        clusters.k_means(spark.createDataFrame(values, "double"), ["value"], 4)
    )
    assert_converged(
        clustered[["value"]].to_numpy(),
        clustered.cluster.to_numpy(),
        min(4, len(set(values))),
    )


def test_calibration_corrects_injected_bias_and_drift(spark):
    rng, rows = random.Random(12), []
    error_fns = {"biased": lambda day: 60.0, "drifting": lambda day: 8.0 * day}
    for hour in range(0, 6 * 24, 2):
        true_aqi = rng.uniform(50, 300)
        for device in [*error_fns, *(f"sound-{i}" for i in range(8))]:
            reading = (
                true_aqi
                + error_fns.get(device, lambda day: 0)(hour / 24)
                + rng.gauss(0, 2)
            )
            record = {
                "device_id": device,
                "timestamp": at(60 * hour),
                "location": "[15.51,107.81]",
            }
            rows += [{**record, "id": str(true_aqi), "air_quality_index": reading}] * (
                5 if device == "biased" else 1
            )
    invalid_rows = [
        {"device_id": "biased", "air_quality_index": value}
        for value in (NAN, 999.9, None)
    ]
    weather = records(
        spark,
        WEATHER,
        rows + invalid_rows + [{"device_id": "unseen", "air_quality_index": 70.0}],
    )

    corrected = calibration.apply_calibration(
        weather, calibration.fit_calibration(weather)
    )
    actual = collect_rows(corrected.select("id", "device_id", "air_quality_index"))
    abs_errors = defaultdict(list)
    for true_aqi, device, aqi in (row for row in actual if row[0]):
        abs_errors[device].append(abs(aqi - float(true_aqi)))
    assert max(map(np.mean, abs_errors.values())) < 4
    assert_same_rows(
        [row[2:] for row in actual if not row[0]], [(NAN,), (999.9,), (None,), (70.0,)]
    )


def test_calibration_preserves_all_records_and_raw_values(spark, tables):
    corrected = calibration.calibrate_weather_sensors(spark, tables[0])
    raw = corrected.select(
        *(
            f"raw_{name}" if name in calibration.SENSORS else name
            for name in WEATHER.columns
        )
    )
    assert_same_rows(raw, read_history(spark, tables[0], WEATHER))


def test_calibration_rarely_adjusts_healthy_sensors(spark, large_sample):
    coefficients = to_pandas(
        calibration.fit_calibration(read_history(spark, large_sample, WEATHER))
    )
    is_aqi = coefficients.sensor == "air_quality_index"
    assert (coefficients[~is_aqi].bias != 0).mean() < 0.02
    assert (coefficients.drift_per_day != 0).mean() < 0.02
    assert 0.02 < (coefficients[is_aqi].bias > 40).mean() < 0.1
