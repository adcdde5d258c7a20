"""Data quality checks for feeds and sensors: out-of-domain values, speed sensor mismatches and frozen cameras."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import GPS, TRAFFIC, VEHICLE, Feed
from kerbflow.functions.clock import utc_date
from kerbflow.functions.domains import VALID_LABELS, VALID_RANGES, in_range
from kerbflow.functions.expressions import all_not_null
from kerbflow.functions.geo import is_valid_position
from kerbflow.operators.asof import group_by_key_and_timestamp
from kerbflow.operators.positions import with_position
from kerbflow.operators.sequences import runs
from kerbflow.sources.tables import read_history, union_feeds

REPORTING_YEAR = 2025
MIN_FROZEN_FRAMES = 3


def profile_feeds(
    read_feed: Callable[[Feed], DataFrame], year: int = REPORTING_YEAR
) -> DataFrame:
    """Count records, nulls and invalid values per feed and column in a single scan."""

    def profile_feed(feed: Feed) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("records"),
                F.count_if(F.isnull(name)).alias("nulls"),
                F.count_if(F.isnotnull(name) & ~_is_valid_value(name, year)).alias(
                    "unexpected"
                ),
            )
            for name in feed.columns
        ]
        return (
            with_position(read_feed(feed))
            .agg(F.array(*column_stats).alias("columns"))
            .select(F.inline("columns"))
        )

    return union_feeds(profile_feed)


def _is_valid_value(column_name: str, year: int) -> Column:
    if column_name in VALID_RANGES:
        return in_range(column_name)
    if column_name in VALID_LABELS:
        return F.col(column_name).isin(*VALID_LABELS[column_name])
    if column_name == "location":
        return is_valid_position()
    if column_name == "timestamp":
        return F.year(utc_date(column_name)) == year
    return F.trim(column_name) != ""


def compare_speeds(vehicles: DataFrame, gps: DataFrame) -> DataFrame:
    """Compare vehicle and GPS speeds per device at the timestamps where both were reported."""

    def select_valid_speeds(records: DataFrame, alias: str) -> DataFrame:
        return records.filter(in_range("speed")).select(
            "device_id", "timestamp", F.col("speed").alias(alias)
        )

    ticks = group_by_key_and_timestamp(
        select_valid_speeds(vehicles, "vehicle"), select_valid_speeds(gps, "gps")
    ).agg(F.max("vehicle").alias("vehicle"), F.max("gps").alias("gps"))
    is_paired = all_not_null("vehicle", "gps")
    abs_diff = F.abs(F.col("vehicle") - F.col("gps"))
    return ticks.groupBy("device_id").agg(
        F.count_if(is_paired).alias("pairs"),
        F.count_if(F.isnull("gps")).alias("vehicle_only"),
        F.count_if(F.isnull("vehicle")).alias("gps_only"),
        F.avg(F.when(is_paired, F.col("vehicle"))).alias("mean_vehicle_speed"),
        F.avg(F.when(is_paired, F.col("gps"))).alias("mean_gps_speed"),
        F.avg(abs_diff).alias("mean_abs_diff"),
        F.max(abs_diff).alias("max_abs_diff"),
    )


def find_frozen_periods(
    traffic: DataFrame, min_frames: int = MIN_FROZEN_FRAMES
) -> DataFrame:
    """Find runs of consecutive identical snapshots per camera and flag those that are ongoing.

    After one snapshot is selected per frame, frames are compared by the SHA-256 digest of its full text.
    """
    frames = (
        traffic.filter(
            F.isnotnull("timestamp")
            & (F.col("camera_id") != "")
            & (F.col("snapshot") != "")
        )
        .groupBy("camera_id", "timestamp")
        .agg(F.sha2(F.min("snapshot"), 256).alias("image"))
    )
    image_runs = runs(
        frames,
        ["camera_id"],
        ["image"],
        lambda previous, current: previous.image == current.image,
    )
    return image_runs.filter(F.col("size") >= min_frames).select(
        "camera_id",
        F.col("first.timestamp").alias("start_time"),
        F.col("last.timestamp").alias("end_time"),
        F.col("size").alias("frames"),
        F.isnull("next").alias("ongoing"),
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, blanks and unexpected values in every column of the five landed feeds."""
    return profile_feeds(lambda feed: read_history(spark, data_dir, feed))


def speed_sensor_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's vehicle speed with its GPS speed to find miscalibrated units."""
    return compare_speeds(
        read_history(spark, data_dir, VEHICLE), read_history(spark, data_dir, GPS)
    )


def frozen_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a camera repeatedly sent the same image."""
    return find_frozen_periods(read_history(spark, data_dir, TRAFFIC))
