"""Tests that approximate aggregates stay within their stated error bounds."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.feeds import GPS
from kerbflow.plans.broker import approx_ingest_lag_percentiles, summarise_lag
from kerbflow.plans.fleet import approx_active_devices, estimate_devices, sketch_devices
from tests.support import at, query_rows, collect_rows


def assert_lag_summary(summary, lags):
    count, min_lag, max_lag, *estimates = summary
    lags = np.array(lags)
    assert (count, min_lag, max_lag) == (len(lags), lags.min(), lags.max())
    assert estimates == sorted(estimates)
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
        assert estimate in lags
        assert (lags < estimate).sum() <= (quantile + 0.005) * count + 1
        assert (lags <= estimate).sum() >= (quantile - 0.005) * count - 1


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_stored_log_lag_percentiles_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = """-- uses: decoded
        SELECT topic, date_trunc('hour', broker_time), list(epoch_us(broker_time) - epoch_us(timestamp))
        FROM decoded WHERE timestamp IS NOT NULL GROUP BY ALL"""
    actual = sorted(collect_rows(approx_ingest_lag_percentiles(spark, data_dir)))
    for row, (topic, hour, lags) in zip(
        actual, sorted(query_rows(exact_sql, data_dir)), strict=True
    ):
        assert row[:2] == (topic, hour)
        assert_lag_summary(row[2:], lags)


def test_large_group_lags_stay_exact_beyond_double_precision(spark, broker):
    rng = random.Random(11)
    lags = [int(rng.expovariate(1e-6)) for _ in range(45_000)] + [
        2**54 + 2 * i + 1 for i in range(5_000)
    ]
    for batch in range(4):
        broker.send(
            GPS.topic, *({"timestamp": at(micros=-lag)} for lag in lags[batch::4])
        )
    (row,) = collect_rows(summarise_lag(broker.source.read(spark)))
    assert_lag_summary(row[2:], lags)


@pytest.mark.parametrize("tables", ["large_sample", "awkward"])
def test_device_estimates_are_within_error_bounds_at_every_grain(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_sql = """-- uses: history
        SELECT timestamp::DATE AS day, floor(lat * 100)::INT AS north, floor(lon * 100)::INT AS east,
            count(*), count(DISTINCT device_id)
        FROM history WHERE feed = 'vehicle' AND valid AND device_id IS NOT NULL AND timestamp IS NOT NULL
        GROUP BY GROUPING SETS ((day, north, east), (north, east), (day), ())"""
    expected = {row[:3]: row[3:] for row in query_rows(exact_sql, data_dir)}
    actual = collect_rows(approx_active_devices(spark, data_dir))
    assert len(actual) == len(expected)
    for grain, day, cell_lat, cell_lon, readings, devices in actual:
        exact_readings, exact_devices = expected[day, cell_lat, cell_lon]
        assert ("day" in grain, "cell" in grain) == (
            day is not None,
            cell_lat is not None,
        )
        assert readings == exact_readings
        assert abs(devices - exact_devices) <= 0.05 * exact_devices


def test_device_sketches_stay_small_for_a_large_fleet(spark):
    vehicles = spark.range(400_000).select(
        (F.col("id") % 300_000).cast("string").alias("device_id"),
        F.timestamp_seconds(F.floor(F.col("id") / 200_000) * 86_400).alias("timestamp"),
        F.lit("[15.5,107.8]").alias("location"),
    )
    sketches = sketch_devices(vehicles)
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    estimates = dict(
        collect_rows(estimate_devices(sketches).select("grain", "devices"))
    )
    assert estimates == pytest.approx(
        {"cell_day": 200_000, "day": 200_000, "cell": 300_000, "all": 300_000}, rel=0.03
    )
