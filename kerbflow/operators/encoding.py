"""Encode records as keyed messages (`topic`, `key`, `value`). Map-only, and shared by batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.feeds import FEEDS, GPS, Feed
from kerbflow.functions.payload import (
    array_location_member,
    parse_json,
    text_location_member,
    to_payload,
)


def encode(records: DataFrame, feed: Feed) -> DataFrame:
    """Encode each landed record as a message keyed by its id. Decoding the message returns the original record."""
    value = to_payload(feed.schema, {}, text_location_member(F.col("location")))
    return records.select(
        F.lit(feed.topic).alias("topic"), F.col("id").alias("key"), value.alias("value")
    )


def fan_out(ticks: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Produce one message per tick and feed in a single scan.

    Record ids are derived from the tick id, so a task retry or a rerun sends identical messages.
    """
    with_location = ticks.withColumn(
        "location_member", array_location_member(F.col("location"))
    )
    wide = with_location.select(
        *(_tick_message(feed).alias(feed.name) for feed in feeds)
    )
    return wide.select(F.inline(F.array(*wide.columns)))


def _tick_message(feed: Feed) -> Column:
    key = F.concat(F.lit(f"{feed.topic}-"), F.col("tick_id").cast("string"))
    if feed.name == GPS.name:
        # A GPS unit measures its own speed and sends no location.
        value = to_payload(
            feed.schema, {"id": key, "speed": F.col("gps_speed")}, F.lit(None)
        )
    else:
        value = to_payload(feed.schema, {"id": key}, F.col("location_member"))
    return F.struct(
        F.lit(feed.topic).alias("topic"), key.alias("key"), value.alias("value")
    )


def describe_messages(messages: DataFrame) -> DataFrame:
    """Return each message's topic, key, payload text, device id, raw timestamp string and field count."""
    text = F.col("value").cast("string")
    members = F.col("members")
    return messages.withColumn(
        "members", parse_json(text, "map<string,string>")
    ).select(
        "topic",
        "key",
        text.alias("value"),
        members["device_id"].alias("device_id"),
        members["timestamp"].alias("wire_time"),
        F.size(members).alias("field_count"),
    )
