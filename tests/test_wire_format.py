"""Tests for payload decoding and encoding. The malformed payloads are synthetic."""

import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from kerbflow.feeds import FEEDS, GPS, VEHICLE, WEATHER, select_feeds
from kerbflow.operators.decoding import decode, decode_feeds
from kerbflow.operators.encoding import encode, fan_out
from kerbflow.operators.positions import with_position
from kerbflow.sources.tables import read_history, read_ticks
from tests.support import NAN, assert_same_rows, at, records, collect_rows

PAYLOADS = [
    (
        b'{"id":"a","timestamp":"2025-03-10T12:00:00.000007"}',
        {"id": "a", "timestamp": at(micros=7)},
    ),
    (b'{"timestamp":"2025-03-10T19:00:00+07:00"}', {"timestamp": at()}),
    (b'{"timestamp":"2025-03-10T11:30:00.5-0030"}', {"timestamp": at(seconds=0.5)}),
    (b'{"timestamp":"2025-03-10T12:01Z"}', {"timestamp": at(1)}),
    (b'{"id":"a","timestamp":"12:30"}', {"id": "a"}),
    (b'{"id":"a","timestamp":"2025-02-30T00:00:00"}', {"id": "a"}),
    (b'{"location": [10.81, 106.67]}', {"location": "[10.81,106.67]"}),
    (b'{"location":[10.8109999999999999,106.67]}', {"location": "[10.811,106.67]"}),
    (b'{"location":{"lat": 1.0, "lon": 2.0}}', {"location": '{"lat":1.0,"lon":2.0}'}),
    (b'{"id":12,"device_id":true}', {"id": "12", "device_id": "true"}),
    (b'{"id":" A ","device_id":""}', {"id": " A ", "device_id": ""}),
    (b'{"id":"a\xffb"}', {"id": "a�b"}),
    (b'{"id":"a","zzz":1,"ID":"b"}', {"id": "a"}),
    (b'{"temperature":3,"humidity":7}', {"temperature": 3.0, "humidity": 7}),
    (b'{"temperature":NaN,"humidity":12.5}', {"temperature": NAN}),
    (b'{"temperature":"3.5","humidity":-7}', {"humidity": -7}),
    (b'{"temperature":1e2,"humidity":"12"}', {"temperature": 100.0}),
    (b'{"id":"a","humidity":2147483648}', {"id": "a"}),
    (b'{"temperature":{"id":"inner"},"id":"a"}', {"id": "a"}),
    (b'{"id":"a","id":"b"}', {"id": "b"}),
    (b'{"humidity":"x","humidity":2}', {"humidity": 2}),
    (b'{"humidity":1,"humidity":"x"}', {}),
    (b'{"temperature":1,"temperature":{"a":1,"a":2}}', {}),
    (b'{"id":"a","humidity":1', {}),
    (b'[{"id":"a"}]', {}),
    (b"hello", {}),
    (b"null", {}),
    (b"", {}),
    (None, {}),
]


def test_each_payload_decodes_to_one_record(spark):
    messages_df = spark.createDataFrame(
        [(case, WEATHER.topic, payload) for case, (payload, _) in enumerate(PAYLOADS)],
        "case int, topic string, value binary",
    )
    expected = [
        (case, *map(fields.get, WEATHER.columns))
        for case, (_, fields) in enumerate(PAYLOADS)
    ]
    assert_same_rows(decode(messages_df, WEATHER, keep=["case"]), expected)


@pytest.mark.parametrize("columns", [None, ["id"], ["id", "location"], ["id", "speed"]])
def test_fuzzed_payload_has_id_iff_json_is_parseable(spark, columns):
    rng = random.Random(3)
    valid_body = (
        '"location":[15.5,107.8],"speed":3,"make":{"a":[true,null]},"model":"m\\n"'
    )
    bodies = [
        '"location":[15.5,None],"speed":3',
        '"location":[15.5,abc]',
        '"speed":[1,None],"year":1',
    ]
    for _ in range(1500):
        start = rng.randrange(len(valid_body))
        bodies.append(
            valid_body[:start]
            + rng.choice([*'[]{,:"\\ .-e0x', ""])
            + valid_body[start + rng.randrange(3) :]
        )
    payloads = [f'{{"id":"a",{body}}}' for body in bodies]

    def parse_expected_id(payload):
        try:
            return json.JSONDecoder().raw_decode(payload)[0]["id"]
        except ValueError:
            return None

    rows = [(payload, VEHICLE.topic, payload.encode()) for payload in payloads]
    df = decode(
        spark.createDataFrame(rows, "text string, topic string, value binary"),
        VEHICLE,
        columns,
        ["text"],
    )
    assert_same_rows(
        df.select("text", "id"),
        [(payload, parse_expected_id(payload)) for payload in payloads],
    )
    assert df.filter("id IS NULL").drop("text").dropna(how="all").isEmpty()


def test_misrouted_record_is_decoded_with_topic_schema(spark):
    payload = b'{"id":"a","speed":3,"make":"Orvo"}'
    messages_df = spark.createDataFrame(
        [(GPS.topic, payload), ("GPS_DATA", payload)], "topic string, value binary"
    )
    assert collect_rows(decode_feeds(messages_df, ["id", "speed", "make"])) == [
        ("gps", "a", 3.0, None)
    ]


def test_with_position_parses_only_arrays_of_numbers_and_nulls(spark):
    invalid = [
        None,
        "",
        "[]",
        "no fix",
        '["1","2"]',
        "[1,2",
        "[1,2] x",
        "[1,2,]",
        "[1,2,true]",
        "[01,2]",
        "[[1,2]]",
    ]
    cases = [
        (" [ 1.5 ,\n-2e1 ] ", 1.5, -20.0),
        ("[null,2]", None, 2.0),
        ("[1]", 1.0, None),
        ("[" + "1," * 50_000 + "2]", 1.0, 1.0),
        *((location, None, None) for location in invalid),
    ]
    assert_same_rows(
        with_position(
            spark.createDataFrame([case[:1] for case in cases], "location string")
        ),
        cases,
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_encode_decode_round_trip(spark, awkward, feed):
    def normalize(df):
        unparsed_location = F.when(F.isnull("lat") & F.isnull("lon"), F.col("location"))
        return with_position(df).withColumn("location", unparsed_location)

    landed_df = read_history(spark, awkward, feed)
    assert_same_rows(
        normalize(decode(encode(landed_df, feed), feed)),
        normalize(landed_df),
        tolerance=0,
    )


def test_encode_writes_unquoted_numbers_and_microseconds_and_omits_null_fields(spark):
    record = {
        "id": "a",
        "timestamp": datetime(2025, 3, 4, 8, 5, 9, tzinfo=UTC),
        "location": "[1.5,null]",
        "speed": NAN,
    }
    assert collect_rows(encode(records(spark, VEHICLE, [record, {}]), VEHICLE)) == [
        (
            "vehicle_data",
            "a",
            b'{"id":"a","timestamp":"2025-03-04T08:05:09.000000","location":[1.5,null],"speed":NaN}',
        ),
        ("vehicle_data", None, b"{}"),
    ]


def test_fan_out_applies_topic_overrides(spark, sample):
    ticks_df = read_ticks(spark, sample)
    messages = collect_rows(fan_out(ticks_df, select_feeds(["gps"], {"gps": "fixes"})))
    assert len(messages) == ticks_df.count()
    for topic, key, value in messages:
        assert topic == "fixes"
        assert json.loads(value)["id"] == key
        assert "location" not in json.loads(value)


@pytest.mark.parametrize(
    "names, topics",
    [(["bus"], {}), (None, {"bus": "x"}), (None, {"gps": "vehicle_data"})],
)
def test_select_feeds_rejects_unknown_feeds_and_duplicate_topics(names, topics):
    with pytest.raises(ValueError):
        select_feeds(names, topics)
