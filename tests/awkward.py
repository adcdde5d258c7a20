"""Small synthetic tables of edge cases: ties, boundary values, duplicates and malformed payloads.

Timestamps fall on, or one microsecond either side of, the thresholds the jobs use. A third of the rows share
one device id. Positions cluster around the destination, the antimeridian and the north pole.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kerbflow.feeds import FEEDS
from tests.support import NAN, TABLES, table_schema

DEVICES = ["shared"] * 4 + ["a", "A", "a ", "", "～", "\U0001f697", "b", None]
GAP_SECONDS = [
    0,
    0,
    5,
    10,
    15,
    15,
    30,
    30,
    45,
    60,
    60,
    60,
    120,
    120,
    180,
    300,
    600,
    900,
]
CENTRES = (
    [(15.5965, 107.8569)] * 5
    + [(15.55, 107.80)] * 2
    + [(-0.0005, 179.9995), (89.9975, 20.0)]
)
EDGE_CASE_LOCATIONS = [
    [],
    [15.6],
    [None, 107.9],
    [15.6, 107.9, 3.0],
    [107.8, 15.5],
    [0.0, 0.0],
    [-90.0, -180.0],
    None,
]
MALFORMED_LOCATION_STRINGS = [
    "",
    "no fix",
    '["15.6","107.9"]',
    '{"lat":15.6}',
    "[15.6,107.9",
    "[15.6,107.9] x",
    "[15.6,true]",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    datetime(2035, 3, 1, tzinfo=UTC),
]
FIELD_VALUES = {
    "speed": [0.5, 1.0, 12.5, 30.0, 30.0, 40.0, 55.25, 250.0, 250.5, -1.0, NAN, None],
    "direction": ["North", "South", " ", None],
    "make": ["Kédrun"] * 8 + ["KÉDRUN ", "Varnok", " ", "unknown", None],
    "model": ["Orvo"] * 8 + [" orvo", "Pell", None],
    "year": [2020] * 8 + [1900, 2101, None],
    "fuel_type": ["Petrol"] * 8 + ["PETROL", "Hybrid", "", None],
    "vehicle_type": ["private", "taxi", "", None],
    "camera_id": ["cam-1", "cam-1", "CAM-1 ", "cam-2", "cam-3", " ", "", None],
    "snapshot": ["QUJD"] * 6 + ["qujd", "QUJD" * 3000, "QUJD" * 3000 + "x", "", None],
    "temperature": [19.0, 27.5, 35.0, 35.5, NAN, None],
    "weather_condition": [
        "Sunny",
        "Cloudy",
        "Rain",
        "Rain",
        "Rain",
        " RAIN",
        "Fog",
        None,
    ],
    "precipitation": [0.0, 3.5, 25.0, 999.9, None],
    "wind_speed": [0.0, 17.5, 100.0, NAN, None],
    "humidity": [0, 55, 100, 255, None],
    "air_quality_index": [0.0, 150.0, 150.5, 320.0, 500.0, 999.9, NAN, None],
    "status": ["Active", "Active", "Active", "Resolved", "Resolved", "resolved", None],
    "type": ["Accident"] * 4 + ["Fire", "Medical", "Policy", "None", None],
    "description": [
        "Crash at the gate",
        'Smoke {"speed":"NaN"}\nand a back\\slash',
        "Đường \U0001f692",
        "",
        None,
    ],
}
BLANK_PAYLOADS = [None, b"", b" ", b"null", b"{}"]
MALFORMED_PAYLOADS = [
    *BLANK_PAYLOADS,
    b"[]",
    b"12",
    b'"id"',
    b'[{"id":"x"}]',
    b"\x00\xff\xfe",
    b'{"id":"x",',
]
EXTRA_JSON_FIELDS = [
    b'"speed":"3.5"',
    b'"speed":7',
    b'"speed":{"a":1,"a":2}',
    b'"year":12.5',
    b'"year":3000000000',
    b'"humidity":"12"',
    b'"temperature":[1]',
    b'"timestamp":"12:30"',
    b'"timestamp":"2025-02-30T00:00:00"',
    b'"id":null',
    b'"id":12',
    b'"device_id":true',
    b'"device_id":"bad \xff byte"',
    b'"ID":"other"',
    b'"diag":{"codes": [5]}',
    b'"q\\"uote":"s"',
    b'"":null',
]


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write every table as Parquet, leaving those not given in `rows` empty."""
    for table in TABLES:
        pq.write_table(
            pa.Table.from_pylist(rows.get(table, []), table_schema(table)),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    history_ticks = _generate_ticks(rng, datetime(2025, 3, 7, 22, tzinfo=UTC))
    history_tables = {
        f"{feed.name}_history": [
            {**record, "location": _generate_location_string(rng, record["location"])}
            for record in _generate_records(rng, history_ticks, feed)
        ]
        for feed in FEEDS
    }
    vehicle_ticks = [
        {
            **_generate_field_values(rng),
            **tick,
            "tick_id": 3 * i,
            "gps_speed": rng.choice(FIELD_VALUES["speed"]),
        }
        for i, tick in enumerate(
            _generate_ticks(rng, datetime(2025, 3, 12, tzinfo=UTC))
        )
    ]
    for tick in rng.sample(vehicle_ticks, 40):
        tick["location"] = rng.choice([[NAN, 107.9], [15.6, NAN]])
    raw_device_ids = [" A", "A ", " ", None, "unknown", "share"]
    erasure_requests = [
        {"request_id": i, "device_id": device_id}
        for i, device_id in enumerate(raw_device_ids)
    ]
    other_tables = {
        "topic_messages": _generate_messages(rng),
        "geofences": _build_geofences(),
        "erasure_requests": erasure_requests,
    }
    return write_tables(
        data_dir, vehicle_ticks=vehicle_ticks, **history_tables, **other_tables
    )


def _generate_ticks(rng: random.Random, start: datetime) -> list[dict]:
    """Generate short trips of one or two co-located devices, with stops and reporting gaps."""
    ticks = []
    for trip in range(36):
        event_time = start + timedelta(minutes=5 * rng.randrange(60))
        (lat, lon), device_ids = rng.choice(CENTRES), rng.sample(
            DEVICES, rng.choice([1, 2])
        )
        stationary_steps = range(rng.randrange(15), rng.randrange(25))
        for step in range(25):
            event_time += timedelta(seconds=rng.choice(GAP_SECONDS))
            lat = min(lat + rng.uniform(-7e-4, 8e-4), 90)
            lon = (lon + rng.uniform(-7e-4, 8e-4) + 180) % 360 - 180
            incident_ids = [f"{start.day}-{trip}-{step // 5}", f"{trip}-{step}"]
            for device_id in device_ids:
                jittered_time = event_time + timedelta(
                    microseconds=rng.choice([0] * 6 + [1, -1])
                )
                position = [round(lat - rng.uniform(0, 6e-4), 6), round(lon, 6)]
                tick = {
                    "device_id": device_id,
                    "timestamp": (
                        jittered_time
                        if rng.random() < 0.97
                        else rng.choice(EDGE_CASE_TIMESTAMPS)
                    ),
                    "location": (
                        position
                        if rng.random() < 0.93
                        else rng.choice(EDGE_CASE_LOCATIONS)
                    ),
                    "incident_id": rng.choice([*incident_ids, "hot", "", None]),
                }
                ticks.append(
                    {**tick, "speed": 0.0} if step in stationary_steps else tick
                )
    return ticks


def _generate_field_values(rng: random.Random) -> dict:
    return {name: rng.choice(options) for name, options in FIELD_VALUES.items()}


def _generate_records(rng: random.Random, ticks: list[dict], feed) -> list[dict]:
    records = []
    for tick in ticks:
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
            record_id = rng.choice(
                [f"r{rng.randrange(3000)}"] * 8 + ["again", "", None]
            )
            fields = {"id": record_id, **_generate_field_values(rng), **tick}
            records += [{name: fields[name] for name in feed.columns}] * rng.choice(
                [1] * 6 + [2, 3]
            )
    records += [dict.fromkeys(feed.columns)] * 3
    rng.shuffle(records)
    return records


def _generate_location_string(rng: random.Random, location: list | None) -> str | None:
    if rng.random() < 0.03:
        return rng.choice(MALFORMED_LOCATION_STRINGS)
    return (
        None
        if location is None
        else json.dumps(location, indent=rng.choice([None, None, 1]))
    )


def _generate_messages(rng: random.Random) -> list[dict]:
    start = datetime(2025, 3, 10, 22, tzinfo=UTC)
    ticks = _generate_ticks(rng, start)
    offsets = {}
    messages = []
    for feed in FEEDS:
        for record in _generate_records(rng, ticks, feed):
            sent_at = (
                start
                if record["timestamp"] in EDGE_CASE_TIMESTAMPS
                else record["timestamp"]
            )
            lag = timedelta(
                seconds=rng.choice(
                    [0, 0, 0, 1, 1, 60, 119.999999, 120, -0.000001, 1800, 7200]
                )
            )
            topic_partition = (
                rng.choice([feed.topic] * 50 + ["GPS_DATA", "vehicle_data"]),
                rng.randrange(3),
            )
            offsets[topic_partition] = offsets.get(
                topic_partition, rng.randrange(100)
            ) + rng.choice([1] * 12 + [2, 32, 33, 1000])
            messages.append(
                {
                    "topic": topic_partition[0],
                    "partition_no": topic_partition[1],
                    "offset_no": offsets[topic_partition],
                    "broker_time": sent_at + lag,
                    "key": rng.choice([record["id"]] * 5 + ["shared", None]),
                    "value": _generate_payload(rng, record),
                }
            )
    return messages


def _generate_payload(rng: random.Random, record: dict) -> bytes | None:
    if rng.random() < 0.04:
        return rng.choice(MALFORMED_PAYLOADS)
    fields = {
        name: value
        for name, value in record.items()
        if value is not None or name == "id" or rng.random() < 0.5
    }
    if event_time := record["timestamp"]:
        naive = event_time.replace(tzinfo=None).isoformat()
        with_offset = event_time.astimezone(timezone(timedelta(hours=7))).isoformat()
        fields["timestamp"] = rng.choice([naive, naive, f"{naive}Z", with_offset])
    json_fragments = [
        json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()[1:-1]
    ]
    if rng.random() < 0.15:
        json_fragments.insert(rng.randrange(2), rng.choice(EXTRA_JSON_FIELDS))
    return b"{" + b", ".join(json_fragments) + b"}"


def _build_geofences() -> list[dict]:
    # The extra decimal places keep positions off polygon edges, where containment is ambiguous.
    def build_ring(*vertices):
        return [
            {"lat": 15.59500013 + north * 1e-3, "lon": 107.85500029 + east * 1e-3}
            for north, east in vertices
        ]

    square = build_ring((0, 0), (0, 4), (4, 4), (4, 0))
    geofences = [
        (30.0, square),
        (30.0, square[::-1] + square[-1:]),
        (12.5, build_ring((-2, -2), (6, -2), (1, 1), (6, 7), (-2, 7))),
        (None, build_ring((0, 0), (5, 5), (0, 5), (5, 0))),
        (NAN, build_ring((-99, -99), (-99, 99), (99, 0))),
        (
            40.0,
            [{"lat": lat, "lon": 179.99950001} for lat in (-200.0, 200.0)]
            + [{"lat": 0.0, "lon": 400.0}],
        ),
        (1.0, square[:2]),
        (1.0, square + [{"lat": None, "lon": 107.0}]),
        (1.0, square + [{"lat": NAN, "lon": 107.0}]),
        (1.0, square + [None]),
        (1.0, []),
        (1.0, None),
    ]
    return [
        {
            "fence_id": i,
            "kind": "depot" if i % 2 else "low_emission",
            "speed_limit": speed_limit,
            "ring": vertices,
        }
        for i, (speed_limit, vertices) in enumerate(geofences)
    ]
