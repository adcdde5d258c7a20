"""Decode messages into typed records. Map-only, and shared by batch and streaming.

Decoding never fails and never drops a message:

* A null, empty, malformed or non-object payload produces an all-null record.
* Field names are case-sensitive, unknown fields are ignored, and duplicate keys use the last value.
* A type mismatch nulls only the affected field.
* A string field stores any other JSON value as compact JSON text, which is how `location` is ingested.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from kerbflow.feeds import FEEDS, Feed, combined_schema
from kerbflow.functions.expressions import any_of, evaluate_once, map_literal_lookup
from kerbflow.functions.payload import (
    CORRUPT_RECORD_COLUMN,
    is_type_mismatch,
    parse_fields,
    parse_time,
    parse_tagged_fields,
)


def decode(
    messages: DataFrame,
    feed: Feed,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode each message on the feed's topic into one record.

    Passing `columns` lets the parser skip all other fields. `keep` lists the message columns to pass through.
    """
    fields = _select_fields(feed.schema, columns)
    parsed = _parse(messages.filter(F.col("topic") == feed.topic), fields)
    return parsed.select(
        *keep, *(_typed_value(field).alias(field.name) for field in fields)
    )


def decode_feeds(
    messages: DataFrame,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Decode the messages of several feeds in one pass, adding `feed`. Fields not in a feed's schema are null."""
    fields = _select_fields(combined_schema(feeds), columns)
    feed_messages = messages.filter(F.col("topic").isin([feed.topic for feed in feeds]))
    return _parse(feed_messages, fields).select(
        _feed_name(feeds),
        *keep,
        *(_value_if_declared(field, feeds) for field in fields),
    )


def decode_with_diagnostics(
    messages: DataFrame,
    columns: Sequence[str] | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Return every message with `feed`, its decoded `columns` and flags for errors that decoding silently ignores.

    `feed` is null for messages on other topics. `is_object` indicates whether the payload is a JSON object,
    and `has_misfit` whether any of the feed's fields has a type mismatch. All fields are
    parsed, so the flags don't depend on which `columns` are requested.
    """
    schema = combined_schema(feeds)
    selected_fields = _select_fields(schema, columns)
    checked_fields = [
        field
        for field in schema
        if isinstance(field.dataType, NumericType | TimestampType)
    ]
    has_mismatch = any_of(
        _is_declared(field, feeds) & _is_type_mismatch(field)
        for field in checked_fields
    )
    return _parse(messages, schema.fields).select(
        *messages.columns,
        _feed_name(feeds),
        *(_value_if_declared(field, feeds) for field in selected_fields),
        F.isnotnull("_record").alias("is_object"),
        has_mismatch.alias("has_misfit"),
    )


def _select_fields(
    schema: StructType, columns: Sequence[str] | None
) -> list[StructField]:
    return schema.fields if columns is None else [schema[name] for name in columns]


def _parse(messages: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Add the intermediate columns that `_typed_value` and `_is_type_mismatch` read."""
    numeric_columns = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    timestamp_columns = [
        field.name for field in fields if isinstance(field.dataType, TimestampType)
    ]
    wire_types = {
        field.name: StringType() if field.name in timestamp_columns else field.dataType
        for field in fields
    }
    parsed = messages.withColumn(
        "_record", evaluate_once(parse_fields(F.col("value"), wire_types))
    )
    record = F.col("_record")

    # For duplicate keys, Spark keeps the last value of a valid type rather than the last value. The few payloads
    # flagged as corrupt are therefore parsed again to check the actual last value of each numeric field.
    recheck = F.when(
        record[CORRUPT_RECORD_COLUMN].isNotNull(),
        parse_tagged_fields(F.col("value"), numeric_columns),
    )
    parsed = parsed.withColumn("_recheck", evaluate_once(recheck))
    # Spark also returns a partial record if a syntax error occurs inside a requested field, so null it out.
    parsed = parsed.withColumn(
        "_record", F.when(F.col("_recheck")[CORRUPT_RECORD_COLUMN].isNull(), record)
    )
    for name in timestamp_columns:
        parsed = parsed.withColumn(f"_{name}", evaluate_once(parse_time(record[name])))
    return parsed


def _typed_value(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampType):
        return F.col(f"_{field.name}")
    value = F.col(f"_record.{field.name}")
    return (
        F.when(~_is_type_mismatch(field), value)
        if isinstance(field.dataType, NumericType)
        else value
    )


def _is_type_mismatch(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampType):
        return F.isnotnull(f"_record.{field.name}") & F.isnull(f"_{field.name}")
    return is_type_mismatch(F.col(f"_recheck.{field.name}"), field.dataType)


def _feed_name(feeds: Sequence[Feed]) -> Column:
    return map_literal_lookup(
        F.col("topic"), {feed.topic: feed.name for feed in feeds}
    ).alias("feed")


def _is_declared(field: StructField, feeds: Sequence[Feed]) -> Column:
    return F.col("topic").isin(
        [feed.topic for feed in feeds if field.name in feed.columns]
    )


def _value_if_declared(field: StructField, feeds: Sequence[Feed]) -> Column:
    return F.when(_is_declared(field, feeds), _typed_value(field)).alias(field.name)
