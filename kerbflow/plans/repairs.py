"""Repair of faulty messages: recovering records that failed validation and correcting clock skew."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from kerbflow.feeds import FEEDS, REQUIRED_COLUMNS, Feed, combined_schema
from kerbflow.functions.clock import SECOND, micros, micros_between, utc_date
from kerbflow.functions.expressions import (
    all_null,
    evaluate_once,
    all_not_null,
    map_literal_lookup,
)
from kerbflow.functions.payload import parse_json, parse_time, parse_complete_members
from kerbflow.operators.decoding import decode_feeds
from kerbflow.operators.lookups import lookup_join
from kerbflow.operators.percentiles import exact_percentiles
from kerbflow.sources.tables import MESSAGE_POSITION, read_messages
from kerbflow.storage.scratch import materialize, new_scratch_path, save
from kerbflow.streaming.quarantine import with_verdict

# The quarter of a device's messages with the lowest lag is assumed to have no transmission delay.
LOW_LAG_FRACTION = 0.25
MAX_CLOCK_SKEW = timedelta(days=1)
MAX_DELAY = timedelta(days=30)


def salvage(rejected: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Recover records from rejected messages, such as quarantined ones. Map-only (no shuffle).

    * An array payload is exploded into one record per object, indexed by `element`.
    * A truncated payload keeps its complete JSON members.
    * A missing field falls back to a key that differs only in case or word separators.
    * Quoted numbers are cast to numbers. Values that cannot be cast to the field's type become null.
    * Topics are matched to feeds ignoring case and surrounding spaces. If a record has fields unique to one
      feed, its `feed` is set to that feed regardless of the topic.

    Recovered records must have an id, a device id and a timestamp; nothing is imputed. Other topics are skipped.
    """
    topic_feed = map_literal_lookup(
        F.lower(F.trim("topic")), {feed.topic.lower(): feed.name for feed in feeds}
    )
    payload = F.col("value").cast("string")
    elements = F.when(
        payload.rlike(r"\A\s*\["), parse_json(payload, "array<string>")
    ).otherwise(F.array(payload))
    schema = combined_schema(feeds)
    passthrough_columns = rejected.drop("key", "value", *schema.names).columns
    typed_columns = [
        _cast_to_field_type(F.col("sent")[index], field)
        for index, field in enumerate(schema)
    ]
    records = (
        rejected.select(*passthrough_columns, topic_feed.alias("feed"), "value")
        .filter(F.isnotnull("feed"))
        .select(
            *passthrough_columns,
            "feed",
            F.posexplode(elements).alias("element", "text"),
        )
        .withColumn(
            "members",
            evaluate_once(F.map_entries(parse_complete_members(F.col("text")))),
        )
        .withColumn(
            "sent", evaluate_once(F.array(*map(_raw_field_value, schema.names)))
        )
        .select(*passthrough_columns, "element", "feed", *typed_columns)
        .filter(all_not_null(*REQUIRED_COLUMNS))
        .withColumn("feed", F.coalesce(_infer_feed_from_fields(feeds), "feed"))
    )
    feeds_by_column = {
        name: [feed.name for feed in feeds if name in feed.columns]
        for name in schema.names
    }
    return records.withColumns(
        {
            name: F.when(F.col("feed").isin(feed_names), F.col(name))
            for name, feed_names in feeds_by_column.items()
        }
    )


def _raw_field_value(name: str) -> Column:
    exact_matches = F.filter("members", lambda member: member["key"] == name)
    loose_matches = F.filter(
        "members",
        lambda member: member["key"].rlike(rf"(?i)\A{name.replace('_', '[_-]?')}\z"),
    )
    return F.try_element_at(F.concat(loose_matches, exact_matches), F.lit(-1))["value"]


def _cast_to_field_type(raw_value: Column, field: StructField) -> Column:
    value = (
        parse_time(raw_value)
        if isinstance(field.dataType, TimestampType)
        else raw_value.try_cast(field.dataType)
    )
    return value.alias(field.name)


def _infer_feed_from_fields(feeds: Sequence[Feed]) -> Column:
    def get_exclusive_columns(feed: Feed) -> list[str]:
        return [
            name
            for name in feed.columns
            if sum(name in other.columns for other in FEEDS) == 1
        ]

    candidates = F.array_compact(
        F.array(
            *(
                F.when(~all_null(*get_exclusive_columns(feed)), feed.name)
                for feed in feeds
            )
        )
    )
    return F.when(F.size(candidates) == 1, candidates[0])


def estimate_clock_skew(records: DataFrame) -> DataFrame:
    """Estimate the skew in whole seconds (`ahead_seconds`) per device and `broker_day` on which its clock ran ahead.

    A record cannot reach the broker before it is created, so a negative lag indicates a clock that is ahead.
    A clock that is behind is indistinguishable from late uploads and is ignored.
    """
    lag = micros_between("timestamp", "broker_time")
    lags = records.filter(
        F.isnotnull("device_id") & (F.abs(lag) <= micros(MAX_CLOCK_SKEW))
    ).select("device_id", utc_date("broker_time").alias("broker_day"), lag.alias("lag"))
    device_day_keys = ["device_id", "broker_day"]
    candidates = materialize(
        lags.filter(F.col("lag") < 0).select(*device_day_keys).distinct(),
        "suspect-clocks",
    )
    candidate_lags = lookup_join(lags, candidates, device_day_keys, "left_semi")
    baseline_lags = exact_percentiles(
        candidate_lags, device_day_keys, "lag", {"lag": LOW_LAG_FRACTION}
    )
    ahead_seconds = F.ceil(-F.col("lag") / micros(SECOND))
    return baseline_lags.filter(ahead_seconds > 0).select(
        *device_day_keys, ahead_seconds.alias("ahead_seconds")
    )


def correct_clocks(records: DataFrame) -> DataFrame:
    """Add `ahead_seconds`, `corrected_time` and `correction` to records that include `broker_time`.

    `correction` is 'shifted' if the device's clock ran ahead that day, otherwise 'none'. A timestamp that is null
    or, after shifting, over a second in the future or older than MAX_DELAY is 'replaced' with the broker time.
    """
    skews = materialize(estimate_clock_skew(records), "clock-errors")
    joined = lookup_join(
        records.withColumn("broker_day", utc_date("broker_time")),
        skews,
        ["device_id", "broker_day"],
    )
    ahead_seconds = F.coalesce("ahead_seconds", F.lit(0))
    shifted_time = F.timestamp_micros(
        F.unix_micros("timestamp") - ahead_seconds * micros(SECOND)
    )
    is_plausible = micros_between(shifted_time, "broker_time").between(
        -micros(SECOND), micros(MAX_DELAY)
    )
    return joined.select(
        *records.columns,
        ahead_seconds.alias("ahead_seconds"),
        F.when(is_plausible, shifted_time)
        .otherwise(F.col("broker_time"))
        .alias("corrected_time"),
        F.when(is_plausible, F.when(ahead_seconds > 0, "shifted").otherwise("none"))
        .otherwise("replaced")
        .alias("correction"),
    )


def salvage_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from rejected messages that are array-wrapped, truncated, or have wrong names or types."""
    rejected = with_verdict(read_messages(spark, data_dir), columns=()).filter(
        F.col("verdict") != "ok"
    )
    return save(salvage(rejected), new_scratch_path(spark, "salvaged"))


def correct_device_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a plausible event time for every message, using broker time to correct clocks that run ahead."""
    messages = read_messages(spark, data_dir)
    records = decode_feeds(
        messages, ["device_id", "timestamp"], keep=[*MESSAGE_POSITION, "broker_time"]
    )
    return correct_clocks(materialize(records.drop("feed"), "event-times"))
