"""Helpers for building small inputs and comparing results."""

import itertools
import json
import math
import os
import re
import time
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from kerbflow.definitions import get_sql_definition, prepend_shared_ctes
from kerbflow.feeds import Feed
from kerbflow.sources.messages import LogSource

TABLES = [
    "topic_messages",
    "vehicle_history",
    "gps_history",
    "traffic_history",
    "weather_history",
    "emergency_history",
    "vehicle_ticks",
    "geofences",
    "erasure_requests",
]
NAN = float("nan")
START = datetime(2025, 3, 10, 12, tzinfo=UTC)


def sample_data_dir(size: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def at(minutes: float = 0, seconds: float = 0, micros: int = 0) -> datetime:
    return START + timedelta(minutes=minutes, seconds=seconds, microseconds=micros)


def great_circle_metres(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Compute the great-circle distance from the chord length, independently of the library's formula."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(
            min(
                1, math.dist(to_unit_vector(lat1, lon1), to_unit_vector(lat2, lon2)) / 2
            )
        )
    )


def records(spark, feed: Feed, rows: list[dict]) -> DataFrame:
    """Build a DataFrame of landed records with the feed's schema, filling missing fields with null."""
    return spark.createDataFrame(
        [tuple(row.get(name) for name in feed.columns) for row in rows], feed.schema
    )


class FakeBroker:
    """File-backed message log for tests. Each `send` call writes one Parquet file."""

    def __init__(self, folder: Path):
        folder.mkdir(parents=True)
        self.folder = folder
        self.source = LogSource(str(folder))
        self._offsets = itertools.count()
        self._files = itertools.count()

    def send(
        self, topic: str, *payloads: dict | bytes | None, received: datetime = START
    ) -> None:
        values = [
            (
                json.dumps(p, default=datetime.isoformat).encode()
                if isinstance(p, dict)
                else p
            )
            for p in payloads
        ]
        metadata = {"topic": topic, "partition_no": 0, "broker_time": received}
        self.add(
            [
                {**metadata, "offset_no": next(self._offsets), "value": value}
                for value in values
            ]
        )

    def add(self, messages: list[dict]) -> None:
        file_index = next(self._files)
        path = self.folder / f"{file_index}.parquet"
        pq.write_table(
            pa.Table.from_pylist(messages, table_schema("topic_messages")), path
        )
        # The file source orders files by modification time.
        os.utime(path, (time.time(), time.time() + file_index))


def table_schema(table: str) -> pa.Schema:
    return pq.ParquetDataset(f"{sample_data_dir('sf0.001')}/{table}.parquet").schema


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a self-contained SQL query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def query_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a SQL query that may reference the shared CTEs and return its rows."""
    return collect_rows(run_sql(prepend_shared_ctes(sql), data_dir))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_components(df: DataFrame, node_col: str) -> set[frozenset]:
    """Return the set of `node_col` values for each `component`."""
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(df.select(node_col, "component")):
        nodes_by_component[component].add(node)
    return set(map(frozenset, nodes_by_component.values()))


def brute_force_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert multiset equality, treating NaNs as equal and tolerating floating-point error from summation order."""
    row_lists = [
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    ]
    actual, expected = (sorted(rows, key=_row_sort_key) for rows in row_lists)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_equal(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected)


def assert_matches_definition(spark, job, data_dir: str) -> None:
    actual = job(spark, data_dir).toArrow()
    expected = run_sql(get_sql_definition(job), data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(_with_canonical_json(actual), _with_canonical_json(expected))


def _canonical_payload(text: str) -> str:
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def _canonical_location(text: str) -> str:
    return re.sub(r"\d+\.\d+(E-\d+)?", lambda match: repr(float(match[0])), text)


def _with_canonical_json(table: pa.Table) -> pa.Table:
    """Normalize JSON columns, since engines format very small numbers differently and key order is unspecified."""
    for name, normalize in {
        "value": _canonical_payload,
        "location": _canonical_location,
    }.items():
        if name in table.column_names:
            normalized = pa.array(
                [text and normalize(text) for text in table[name].to_pylist()],
                pa.string(),
            )
            table = table.set_column(table.column_names.index(name), name, normalized)
    return table


def _row_sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is not None, "" if isinstance(value, float) else value) for value in row
    ]
    doubles = [value for value in row if isinstance(value, float)]
    rounded_key = [
        (math.isnan(value), 0 if math.isnan(value) else round(value, 6))
        for value in doubles
    ]
    return exact_key, rounded_key


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
