"""Readers for a deployment's stored tables. Each is a file or folder at `<data_dir>/<name>.parquet`."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.feeds import FEEDS, Feed
from kerbflow.sizing import shuffle_partitions
from kerbflow.storage.files import Folder

MESSAGE_SCHEMA = "topic string, partition_no bigint, offset_no bigint, broker_time timestamp, key string, value binary"
TICK_SCHEMA = (
    "tick_id bigint, device_id string, timestamp timestamp, location array<double>, "
    "speed double, direction string, make string, model string, year int, fuel_type string, "
    "gps_speed double, vehicle_type string, camera_id string, snapshot string, "
    "temperature double, weather_condition string, precipitation double, wind_speed double, humidity int, "
    "air_quality_index double, incident_id string, status string, type string, description string"
)
GEOFENCE_SCHEMA = "fence_id bigint, name string, kind string, speed_limit double, ring array<struct<lat:double,lon:double>>"
ERASURE_SCHEMA = "request_id bigint, device_id string, requested_at timestamp"

# Columns that uniquely identify a message.
MESSAGE_POSITION = ("topic", "partition_no", "offset_no")
# Sort keys that put a topic's messages in the order the broker received them.
BROKER_SORT_KEYS = ("broker_time", "partition_no", "offset_no")

_BATCH_BYTES_PER_TASK = 256 * 2**20
_BATCH_LIMIT_OPTIONS = {"maxbytespertrigger", "maxfilespertrigger"}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_history(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw history as landed, before cleaning."""
    return spark.read.schema(feed.schema).parquet(
        table_path(data_dir, f"{feed.name}_history")
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived broker log."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(
        table_path(data_dir, "topic_messages")
    )


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ticks (complete device readings) that are pending publication."""
    return spark.read.schema(TICK_SCHEMA).parquet(table_path(data_dir, "vehicle_ticks"))


def read_geofences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the geofences that the operator monitors."""
    return spark.read.schema(GEOFENCE_SCHEMA).parquet(table_path(data_dir, "geofences"))


def read_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data erasure requests, with device ids exactly as their owners entered them."""
    return spark.read.schema(ERASURE_SCHEMA).parquet(
        table_path(data_dir, "erasure_requests")
    )


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    paced: bool = False,
    **options: str,
) -> DataFrame:
    """Stream a Parquet file or folder: existing files first, then new files as they are added.

    If `paced`, a backlog is read in micro-batches sized to the cluster, unless `options` already set a batch limit.
    """
    if paced and _BATCH_LIMIT_OPTIONS.isdisjoint(map(str.lower, options)):
        options["maxBytesPerTrigger"] = str(
            shuffle_partitions(spark) * _BATCH_BYTES_PER_TASK
        )
    if Folder(spark, path).is_file():
        # The file source only accepts directories and glob patterns.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def union_feeds(get_feed_df: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union one DataFrame per feed, adding a leading `feed` column. Missing columns are filled with null."""
    feed_dfs = [
        get_feed_df(feed).select(F.lit(feed.name).alias("feed"), "*") for feed in FEEDS
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feed_dfs
    )
