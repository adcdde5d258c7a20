"""Streaming enrichment of emergency reports with the latest weather reading from the same device."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.feeds import EMERGENCY, WEATHER
from kerbflow.functions.clock import HOUR, shifted, time_bucket
from kerbflow.functions.domains import WEATHER_MAX_AGE, is_active_incident
from kerbflow.functions.expressions import all_not_null
from kerbflow.operators.asof import asof_join
from kerbflow.operators.decoding import decode
from kerbflow.operators.lookups import lookup_join
from kerbflow.sinks.outputs import StreamOutput
from kerbflow.sources.tables import BROKER_SORT_KEYS
from kerbflow.storage.scratch import cached, materialize
from kerbflow.streaming.replay import run_in_broker_order

_REPORT_KEY_COLUMNS = [
    "partition_no",
    "offset_no",
    "incident_id",
    "device_id",
    "timestamp",
]
_WEATHER_COLUMNS = ["weather_condition", "precipitation", "wind_speed"]
# Periods map to partitions modulo this count, so bad device clocks can't cause unbounded partition growth.
_NUM_PARTITIONS = 1024


def start_incident_weather(
    messages: DataFrame, output: StreamOutput, period: timedelta = HOUR
) -> StreamingQuery:
    """Maintain a table of active reports enriched with weather; read it with `read_incident_weather`.

    A stream-stream join can't retract a row when weather arrives late, and would drop data behind its
    watermark. Instead, both sides are stored partitioned by event-time `period`. Each batch reads only the
    partitions it can affect, and appends a new `revision` only for reports in the affected devices and
    ten-minute buckets. The period is fixed for the table's lifetime and should be slightly longer than a batch.
    """
    weather_table = output.side_table("weather", "period")
    report_table = output.table("period")
    event_period = time_bucket("timestamp", period)
    expiry_period = time_bucket(shifted("timestamp", WEATHER_MAX_AGE), period)

    def extract_reports(batch_df: DataFrame) -> DataFrame:
        columns = ["incident_id", "device_id", "timestamp", "status", "type"]
        reports = decode(batch_df, EMERGENCY, columns, keep=BROKER_SORT_KEYS).filter(
            is_active_incident()
        )
        return reports.select(
            *_REPORT_KEY_COLUMNS,
            F.coalesce(F.pmod(event_period, _NUM_PARTITIONS), F.lit(-1)).alias(
                "period"
            ),
        )

    def extract_weather(batch_df: DataFrame) -> DataFrame:
        weather = decode(
            batch_df,
            WEATHER,
            ["device_id", "timestamp", *_WEATHER_COLUMNS],
            keep=BROKER_SORT_KEYS,
        )
        valid_df = weather.filter(all_not_null("device_id", "timestamp"))
        exploded_df = valid_df.withColumn(
            "period", F.explode(F.sequence(event_period, expiry_period))
        )
        return exploded_df.withColumn("period", F.pmod("period", _NUM_PARTITIONS))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(extract_reports(batch_df)) as new_reports, cached(
            extract_weather(batch_df)
        ) as new_weather:
            if not weather_table.has_batch(batch_id):
                weather_table.append(new_weather, batch_id)
            periods = (
                new_reports.select("period")
                .union(new_weather.select("period"))
                .distinct()
            )
            partition_filter = F.col("period").isin(
                [row.period for row in periods.collect()]
            )
            existing_reports = (
                report_table.read_or_empty(new_reports.schema)
                .filter(partition_filter)
                .select(*new_reports.columns)
            )
            stale_reports = _filter_by_time_bucket(
                existing_reports, new_weather, WEATHER_MAX_AGE
            ).distinct()
            reports = materialize(stale_reports.unionByName(new_reports), "reports")
            weather = _filter_by_time_bucket(
                weather_table.read().filter(partition_filter), reports, -WEATHER_MAX_AGE
            )
            report_table.append(
                _join_weather(reports, weather).withColumn("revision", F.lit(batch_id)),
                batch_id,
            )

    return output.maintain(
        messages.filter(F.col("topic").isin(EMERGENCY.topic, WEATHER.topic)),
        process_batch,
    )


def read_incident_weather(output: StreamOutput) -> DataFrame:
    """Return the latest revision of each report."""
    weather = F.max_by(F.struct("weather_time", *_WEATHER_COLUMNS), "revision").alias(
        "weather"
    )
    return (
        output.table()
        .read()
        .groupBy(*_REPORT_KEY_COLUMNS)
        .agg(weather)
        .select(*_REPORT_KEY_COLUMNS, "weather.*")
    )


def _filter_by_time_bucket(
    df: DataFrame, reference_df: DataFrame, time_offset: timedelta
) -> DataFrame:
    """Semi-join `df` to `reference_df` on device and ten-minute bucket.

    Each reference row matches its own bucket and the bucket of its timestamp shifted by `time_offset`.
    """

    def to_bucket(timestamp: Column | str) -> Column:
        return time_bucket(timestamp, WEATHER_MAX_AGE)

    buckets = F.explode(
        F.array(to_bucket("timestamp"), to_bucket(shifted("timestamp", time_offset)))
    )
    join_keys_df = reference_df.select("device_id", buckets.alias("span")).distinct()
    return lookup_join(
        df.withColumn("span", to_bucket("timestamp")),
        join_keys_df,
        join_keys_df.columns,
        "left_semi",
    ).drop("span")


def _join_weather(reports: DataFrame, weather: DataFrame) -> DataFrame:
    joined_df = asof_join(
        reports,
        weather,
        F.struct(*BROKER_SORT_KEYS, *_WEATHER_COLUMNS),
        WEATHER_MAX_AGE,
        on_tie=F.max,
    )
    weather_fields = [f"observed.{name}" for name in _WEATHER_COLUMNS]
    return joined_df.select(
        *reports.columns, F.col("observed_at").alias("weather_time"), *weather_fields
    )


def stream_incident_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active emergency report with its device's latest weather reading as of the report time."""
    output = run_in_broker_order(
        spark,
        data_dir,
        [EMERGENCY, WEATHER],
        start_incident_weather,
        "incident_weather",
    )
    return read_incident_weather(output)
