"""Broker log audits: late data, ingestion lag, schema drift and offset gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kerbflow.feeds import FEEDS, Feed
from kerbflow.functions.clock import HOUR, MINUTE, floor_time, micros, micros_between
from kerbflow.functions.expressions import any_of, evaluate_once
from kerbflow.functions.payload import (
    STRING_TAG,
    json_type,
    parse_fields,
    parse_tagged_members,
)
from kerbflow.operators.decoding import decode_feeds
from kerbflow.operators.lookups import lookup_join
from kerbflow.operators.sequences import with_running_aggregate
from kerbflow.sources.tables import read_messages
from kerbflow.storage.scratch import materialize

CANDIDATE_DELAY_MINUTES = (2, 10, 60, 1440)
LAG_PERCENTILES = (50, 95, 99)

# A KLL sketch of this size has a normalised rank error below 0.1%.
_LAG_SKETCH_SIZE = 4096
_OFFSET_WORD_BITS = 5
_OFFSETS_PER_WORD = 1 << _OFFSET_WORD_BITS


def audit_lateness(
    messages: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """Count the records and devices a stateful operator would treat as late, per topic and watermark delay.

    Lateness is measured against the maximum event time the topic received before the record arrived.
    """
    arrival_keys = ["topic", "broker_time"]
    decoded = decode_feeds(messages, ["device_id", "timestamp"], keep=arrival_keys)
    records = materialize(decoded.filter(F.isnotnull("timestamp")), "event-times")
    arrivals = records.groupBy(*arrival_keys).agg(F.max("timestamp").alias("newest"))
    watermarks = with_running_aggregate(
        arrivals,
        "mark",
        F.max,
        F.col("newest"),
        ["topic"],
        "broker_time",
        inclusive=False,
    )

    lateness = F.greatest(micros_between("timestamp", "mark"), F.lit(0))
    late_counts = [
        F.struct(
            F.lit(delay).alias("delay_minutes"),
            F.count_if(lateness > delay * micros(MINUTE)).alias("late"),
        )
        for delay in delay_minutes
    ]
    device_stats = (
        lookup_join(records, watermarks, arrival_keys, "inner")
        .groupBy("topic", "device_id")
        .agg(
            F.count("*").alias("records"),
            F.max(lateness).alias("worst"),
            F.array(*late_counts).alias("delays"),
        )
    )
    return (
        device_stats.select("*", F.inline("delays"))
        .groupBy("topic", "delay_minutes")
        .agg(
            F.sum("records").alias("records"),
            F.sum("late").alias("late_records"),
            F.count_if(F.isnotnull("device_id") & (F.col("late") > 0)).alias(
                "late_devices"
            ),
            F.max("worst").alias("max_late_micros"),
        )
    )


def summarise_lag(
    messages: DataFrame, percentiles: Sequence[int] = LAG_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of device-to-broker lag per topic and broker hour.

    Uses an integer KLL sketch because `percentile_approx` would round the very large lags caused by clock skew.
    """
    records = decode_feeds(
        messages, ["timestamp"], keep=["topic", "broker_time"]
    ).filter(F.isnotnull("timestamp"))
    hourly_stats = (
        records.withColumn("lag", micros_between("timestamp", "broker_time"))
        .groupBy("topic", floor_time("broker_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.min("lag").alias("min_micros"),
            F.max("lag").alias("max_micros"),
            F.kll_sketch_agg_bigint("lag", _LAG_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = {
        f"p{percentile}_micros": F.kll_sketch_get_quantile_bigint(
            "sketch", F.lit(percentile / 100)
        )
        for percentile in percentiles
    }
    return hourly_stats.withColumns(estimates).drop("sketch")


def profile_payloads(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Profile the top-level fields and JSON types seen per topic, flagging the fields declared in its schema."""
    members = (
        messages.filter(F.col("topic").isin([feed.topic for feed in feeds]))
        .withColumn("members", evaluate_once(parse_tagged_members(F.col("value"))))
        .select(
            "topic", "broker_time", F.inline(_deduplicate_json_keys(F.col("members")))
        )
    )
    field_name = F.substr("key", F.lit(len(STRING_TAG) + 1))
    by_field = members.groupBy(
        "topic", field_name.alias("field"), json_type(F.col("value")).alias("json_type")
    )
    is_declared = any_of(
        (F.col("topic") == feed.topic) & F.col("field").isin(feed.columns)
        for feed in feeds
    )
    return by_field.agg(
        F.count("*").alias("messages"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    ).select(
        "topic",
        "field",
        "json_type",
        is_declared.alias("declared"),
        "messages",
        "first_seen",
        "last_seen",
    )


def _deduplicate_json_keys(members: Column) -> Column:
    keys = F.map_keys(members)
    entries = F.map_entries(members)

    def is_last(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        F.filter(entries, is_last)
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report the message count, topic share, offset gaps and key mismatches per broker partition.

    Sorting offsets would send a hot partition through a single task. Instead, offsets are encoded as bitmap
    words that are aggregated map-side: `held` has a bit set for each offset and `preceded` for each
    offset + 1. A bit set in `held` but not in `preceded` marks the start of a contiguous offset range.
    """
    record_id = parse_fields(F.col("value"), {"id": StringType()})["id"]
    key_mismatch = F.isnotnull("id") & ~F.col("key").eqNullSafe(F.col("id"))

    def encode_offset(offset: Column, is_observed: bool) -> Column:
        bit = F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.pmod(offset, _OFFSETS_PER_WORD).cast("int"),
        )
        word_index = F.shiftright(offset, _OFFSET_WORD_BITS)
        return F.struct(
            word_index.alias("word"),
            bit.alias("bit"),
            F.lit(is_observed).alias("is_own"),
        )

    offset = F.col("offset_no")
    is_observed = F.col("is_own")
    bitmaps = (
        messages.withColumn("id", evaluate_once(record_id))
        .select(
            "*",
            F.inline(
                F.array(
                    encode_offset(offset, True),
                    encode_offset(F.try_add(offset, F.lit(1)), False),
                )
            ),
        )
        .groupBy("topic", "partition_no", "word")
        .agg(
            F.bit_or(F.when(is_observed, F.col("bit")).otherwise(0)).alias("held"),
            F.bit_or(F.when(~is_observed, F.col("bit")).otherwise(0)).alias("preceded"),
            F.count_if(is_observed).alias("messages"),
            F.count_if(is_observed & key_mismatch).alias("miskeyed"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
        )
    )
    range_starts = F.col("held").bitwiseAND(F.bitwise_not("preceded"))
    partitions = bitmaps.groupBy("topic", "partition_no").agg(
        F.sum("messages").alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.sum(F.bit_count(range_starts)) - 1).alias("gaps"),
        (
            F.max("last_offset")
            - F.min("first_offset")
            - F.sum(F.bit_count("held"))
            + 1
        ).alias("missing_offsets"),
        F.sum("miskeyed").alias("miskeyed"),
    )
    topic_share = F.col("messages") / F.sum("messages").over(
        Window.partitionBy("topic")
    )
    return partitions.select(
        *partitions.drop("miskeyed").columns,
        topic_share.alias("topic_share"),
        "miskeyed",
    )


def watermark_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that would be late under watermark delays of 2 minutes and longer."""
    return audit_lateness(read_messages(spark, data_dir))


def approx_ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate device-to-broker lag percentiles per topic and hour."""
    return summarise_lag(read_messages(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that producers send, including those the fixed schemas drop."""
    return profile_payloads(read_messages(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, skew and key mismatches for each broker partition."""
    return audit_offsets(read_messages(spark, data_dir))
