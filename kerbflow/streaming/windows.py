"""Event-time streaming jobs: speed windows, air quality alerts, driving sessions and the vehicle-GPS join.

These jobs process only on-time records. This bounds their state and prevents a single device whose clock
is years ahead from advancing the watermark and making every other record late.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.feeds import GPS, VEHICLE, WEATHER, Feed
from kerbflow.functions.clock import to_interval_string, micros, micros_between
from kerbflow.functions.domains import in_range, plausible
from kerbflow.functions.geo import CELL_COLUMNS, grid_cell
from kerbflow.operators.decoding import decode
from kerbflow.operators.positions import filter_valid_positions
from kerbflow.operators.trips import TRIP_GAP
from kerbflow.sinks.outputs import StreamOutput
from kerbflow.sources.tables import BROKER_SORT_KEYS
from kerbflow.streaming.landing import WATERMARK_DELAY
from kerbflow.streaming.replay import run_in_broker_order

SPEED_WINDOW = timedelta(minutes=5)
AIR_WINDOW = timedelta(minutes=30)
AIR_WINDOW_SLIDE = timedelta(minutes=10)
UNHEALTHY_AQI = 150
MIN_READINGS_PER_ALERT = 2
NUM_SALT_BUCKETS = 4


def decode_on_time_records(
    messages: DataFrame, feed: Feed, columns: Sequence[str]
) -> DataFrame:
    """Decode the feed's records that reached the broker at or after their event time, within the watermark delay."""
    lag = micros_between("timestamp", "broker_time")
    records = decode(messages, feed, ["timestamp", *columns], keep=BROKER_SORT_KEYS)
    return records.filter((lag >= 0) & (lag < micros(WATERMARK_DELAY)))


def _with_watermark(df: DataFrame) -> DataFrame:
    return df.withWatermark("timestamp", to_interval_string(WATERMARK_DELAY))


def start_speed_windows(messages: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Append speed statistics per grid cell and five-minute window once the watermark passes the window."""
    readings = filter_valid_positions(
        decode_on_time_records(messages, VEHICLE, ["location", "speed"]).filter(
            in_range("speed")
        )
    )
    windows = (
        _with_watermark(readings.select("timestamp", *grid_cell(), "speed"))
        .groupBy(F.window("timestamp", to_interval_string(SPEED_WINDOW)), *CELL_COLUMNS)
        .agg(
            F.count("*").alias("readings"),
            F.avg("speed").alias("mean_speed"),
            F.max("speed").alias("max_speed"),
        )
    )
    return output.append(
        windows.select(F.col("window.start").alias("window_start"), "*").drop("window")
    )


def start_air_quality_alerts(
    messages: DataFrame, output: StreamOutput
) -> StreamingQuery:
    """Append an alert for each grid cell and 30-minute sliding window with multiple unhealthy readings."""
    aqi = F.col("air_quality_index")
    records = decode_on_time_records(
        messages, WEATHER, ["id", "location", "air_quality_index"]
    )
    readings = filter_valid_positions(
        records.filter(F.isnotnull("id") & in_range("air_quality_index"))
    )

    # Deduplicate retries with an aggregation, which unlike `dropDuplicates` also reduces rows before the shuffle.
    dedup_keys = [
        "id",
        F.unix_micros("timestamp").alias("micros"),
        "location",
        aqi,
        *grid_cell(),
    ]
    deduped = (
        _with_watermark(readings)
        .groupBy(
            F.window("timestamp", to_interval_string(AIR_WINDOW_SLIDE)), *dedup_keys
        )
        .count()
    )
    windows = deduped.groupBy(
        F.window(
            "window",
            to_interval_string(AIR_WINDOW),
            to_interval_string(AIR_WINDOW_SLIDE),
        ),
        *CELL_COLUMNS,
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(aqi > UNHEALTHY_AQI).alias("high_readings"),
        F.max(aqi).alias("max_aqi"),
    )
    alerts = windows.filter(F.col("high_readings") >= MIN_READINGS_PER_ALERT)
    return output.append(
        alerts.select(F.col("window.start").alias("window_start"), "*").drop("window")
    )


def start_driving_sessions(messages: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Append each driving session once its device has been inactive for longer than `TRIP_GAP`."""
    records = decode_on_time_records(messages, VEHICLE, ["device_id", "speed"]).filter(
        F.isnotnull("device_id")
    )
    sessions = (
        _with_watermark(records)
        .groupBy(
            "device_id", F.session_window("timestamp", to_interval_string(TRIP_GAP))
        )
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("last_time"),
            F.count("*").alias("readings"),
            F.max(plausible("speed")).alias("max_speed"),
        )
    )
    return output.append(sessions.drop("session_window"))


def start_vehicle_gps_join(
    messages: DataFrame, output: StreamOutput, salts: int = NUM_SALT_BUCKETS
) -> StreamingQuery:
    """Join the vehicle and GPS streams on device and event time, appending matches regardless of arrival order.

    Including event time in the join key spreads a hot device across all state partitions and lets the watermark
    evict records that can no longer match. Duplicate keys cause join fan-out, so vehicle records are also salted
    by offset into `salts` buckets, with GPS records replicated to each. `salts` is fixed for a given checkpoint.
    """

    def prepare_join_side(feed: Feed, extra_column: str) -> DataFrame:
        records = decode_on_time_records(
            messages, feed, ["device_id", "id", "speed", extra_column]
        ).filter(F.isnotnull("device_id"))
        return _with_watermark(
            records.withColumnsRenamed(
                {"id": f"{feed.name}_id", "speed": f"{feed.name}_speed"}
            )
        )

    join_keys = ["device_id", "timestamp"]
    vehicle_df = prepare_join_side(VEHICLE, "location").withColumn(
        "salt", F.pmod(F.hash("partition_no", "offset_no"), salts)
    )
    gps_df = prepare_join_side(GPS, "vehicle_type").withColumn(
        "salt", F.explode(F.lit(list(range(salts))))
    )
    joined_df = vehicle_df.join(gps_df, [*join_keys, "salt"])
    return output.append(
        joined_df.select(
            *join_keys,
            "vehicle_id",
            "gps_id",
            "location",
            "vehicle_speed",
            "gps_speed",
            "vehicle_type",
        )
    )


def stream_speed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic speeds per grid cell for finalized five-minute windows."""
    return run_in_broker_order(
        spark, data_dir, [VEHICLE], start_speed_windows, "speed_windows"
    ).read()


def stream_air_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells and 30-minute windows with at least two unhealthy air quality readings."""
    return run_in_broker_order(
        spark, data_dir, [WEATHER], start_air_quality_alerts, "air_quality_alerts"
    ).read()


def stream_driving_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed driving sessions."""
    return run_in_broker_order(
        spark, data_dir, [VEHICLE], start_driving_sessions, "driving_sessions"
    ).read()


def stream_vehicle_gps_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GPS records enriched with vehicle position and speed by a stream-stream join on device and event time."""
    return run_in_broker_order(
        spark, data_dir, [VEHICLE, GPS], start_vehicle_gps_join, "vehicle_gps"
    ).read()
