"""Tests for message recovery and clock skew correction. All payloads are synthetic and deliberately corrupted."""

import pytest
from pyspark.sql import functions as F

from kerbflow.feeds import EMERGENCY, GPS, VEHICLE, WEATHER
from kerbflow.operators.decoding import decode
from kerbflow.operators.encoding import fan_out
from kerbflow.plans.repairs import correct_clocks, salvage, salvage_rejected_messages
from kerbflow.sources.tables import read_ticks
from tests.support import assert_same_rows, at, collect_rows

PAYLOAD_PREFIX = b'{"id":"a","device_id":"d","timestamp":"2025-03-10T12:00:00"'


@pytest.mark.parametrize(
    "feed", [VEHICLE, WEATHER, EMERGENCY], ids=lambda feed: feed.name
)
def test_salvage_recovers_records_from_malformed_messages(spark, sample, feed):
    valid_df = fan_out(
        read_ticks(spark, sample).dropna(subset=["device_id", "timestamp"]), [feed]
    )
    misspelt = F.replace(
        F.col("value").cast("string"), F.lit('"device_id":'), F.lit('"deviceId":')
    )
    quoted = F.regexp_replace(
        misspelt, r'"(speed|year|humidity|temperature)":([^,}]+)', '"$1":"$2"'
    )
    malformed_df = valid_df.select(
        F.upper("topic").alias("topic"),
        F.concat(F.lit("["), quoted, F.lit("]")).alias("value"),
    )
    expected = decode(valid_df, feed).select(F.lit(feed.name), "*")
    assert_same_rows(salvage(malformed_df).select("feed", *feed.columns), expected)


def test_salvage_keeps_only_complete_fields_of_truncated_payload(spark, broker):
    payload = (
        PAYLOAD_PREFIX
        + b',"location":[1.5,2.5],"speed":125,"make":"a \\"b\\", c","year":2020}'
    )
    broker.send(VEHICLE.topic, *(payload[:length] for length in range(len(payload))))

    def get_value_if_complete(suffix, value, length):
        return value if length >= payload.index(suffix) + len(suffix) else None

    value_by_suffix = {b"2.5]": "[1.5,2.5]", b"125,": 125.0, b', c"': 'a "b", c'}
    expected = [
        (
            length,
            *(
                get_value_if_complete(suffix, value, length)
                for suffix, value in value_by_suffix.items()
            ),
            None,
        )
        for length in range(len(PAYLOAD_PREFIX), len(payload))
    ]
    actual = salvage(broker.source.read(spark))
    assert_same_rows(
        actual.select("offset_no", "location", "speed", "make", "year"), expected
    )


def test_salvage_infers_feed_from_record_fields(spark, broker):
    broker.send(
        GPS.topic,
        PAYLOAD_PREFIX + b',"humidity":12.5,"wind_speed":3,"speed":9}',
        PAYLOAD_PREFIX + b',"ID":"other","make":"m","snapshot":"s","speed":9}',
        b"[" + PAYLOAD_PREFIX + b"},null,7," + PAYLOAD_PREFIX + b',"status":""}]',
    )
    broker.send(
        GPS.topic,
        None,
        b"",
        b"\x00\xff",
        b"[]",
        b"{}",
        PAYLOAD_PREFIX.replace(b"2025", b"noon") + b"}",
    )
    broker.send("telemetry_test", PAYLOAD_PREFIX + b"}")
    assert_same_rows(
        salvage(broker.source.read(spark)).select(
            "offset_no", "element", "feed", "id", "speed", "humidity"
        ),
        [
            (0, 0, "weather", "a", None, None),
            (1, 0, "gps", "a", 9.0, None),
            (2, 0, "gps", "a", None, None),
            (2, 3, "emergency", "a", None, None),
        ],
    )


def test_salvage_recovers_records_for_every_rejection_reason_except_empty(
    spark, sample
):
    verdicts = {
        verdict
        for verdict, in collect_rows(
            salvage_rejected_messages(spark, sample).select("verdict")
        )
    }
    assert verdicts == {"unknown_topic", "not_object", "bad_field", "missing_field"}


def test_correct_clocks_shifts_fast_clocks_but_not_late_uploads(spark):
    delays = [0.1, 0.2, 0.3, 0.4, 2, 600, 900]
    expected = [
        ("fast", at(step, 45), at(step, delay), at(step), "shifted")
        for step, delay in enumerate(delays)
    ]
    expected += [("offline", at(step), at(90), at(step), "none") for step in range(5)]
    invalid_times = [None, at(-1e7), at(1e7)]
    expected += [
        (device, time, at(9), at(9), "replaced")
        for device in ("fast", None)
        for time in invalid_times
    ]
    schema = "device_id string, timestamp timestamp, broker_time timestamp"
    corrected = correct_clocks(
        spark.createDataFrame([row[:3] for row in expected], schema)
    )
    assert_same_rows(corrected.drop("ahead_seconds"), expected)
