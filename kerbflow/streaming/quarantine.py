"""Ingestion with validation: valid records are written to their feed and invalid messages are quarantined."""

import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.feeds import FEEDS, REQUIRED_COLUMNS, Feed
from kerbflow.functions.expressions import all_not_null
from kerbflow.operators.decoding import decode_with_diagnostics
from kerbflow.sinks.outputs import AVAILABLE_NOW, StreamOutput, Trigger
from kerbflow.sources.messages import ANY_TOPIC, MessageSource, archived_log
from kerbflow.storage.scratch import new_scratch_path
from kerbflow.streaming.supervisor import supervise

QUARANTINE = "quarantine"

_BROKER_POSITION_COLUMNS = ("partition_no", "offset_no")


def with_verdict(
    messages: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    columns: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Add the decoded `columns` and a `verdict` column holding the message's first validation error, or 'ok'.

    Errors are checked in this order: unknown_topic, empty, not_object, bad_field (a type mismatch)
    and missing_field (no id, device_id or timestamp).
    """
    verdict = (
        F.when(F.isnull("feed"), "unknown_topic")
        .when(F.coalesce(F.octet_length("value"), F.lit(0)) == 0, "empty")
        .when(~F.col("is_object"), "not_object")
        .when(F.col("has_misfit"), "bad_field")
        .when(~all_not_null(*REQUIRED_COLUMNS), "missing_field")
        .otherwise("ok")
    )
    decoded_df = decode_with_diagnostics(
        messages, list(dict.fromkeys([*columns, *REQUIRED_COLUMNS])), feeds
    )
    return decoded_df.select(*messages.columns, *columns, verdict.alias("verdict"))


def land_validated(
    spark: SparkSession,
    source: MessageSource,
    root: str,
    feeds: Sequence[Feed] = FEEDS,
    trigger: Trigger = None,
    strays: re.Pattern | None = None,
) -> None:
    """Like `land`, but write only valid records to the feed directories, keeping their partition and offset.

    Invalid messages are written unchanged, with their verdict, to `<root>/data/quarantine`, where a `LogSource`
    can replay them. Messages are also quarantined if their topic is a case variant of a feed's topic or matches
    `strays`, unless it belongs to a feed that isn't being ingested. A verdict depends only on the message, so
    each message goes to exactly one output even though the outputs have separate checkpoints.
    """
    feed_topics = [feed.topic for feed in feeds]
    topic_pattern = rf"(?i:\s*(?:{'|'.join(map(re.escape, feed_topics))})\s*)" + (
        f"|{strays.pattern}" if strays else ""
    )
    excluded_topics = [feed.topic for feed in FEEDS if feed.topic not in feed_topics]

    def start_feed(feed: Feed) -> StreamingQuery:
        valid_df = with_verdict(
            source.stream(spark, [feed.topic]), [feed], feed.columns
        ).filter(F.col("verdict") == "ok")
        return StreamOutput(spark, root, feed.topic, trigger).append(
            valid_df.select(*feed.columns, *_BROKER_POSITION_COLUMNS)
        )

    def start_quarantine() -> StreamingQuery:
        messages = source.stream(spark, re.compile(topic_pattern)).filter(
            ~F.col("topic").isin(excluded_topics)
        )
        invalid_df = with_verdict(messages, feeds).filter(F.col("verdict") != "ok")
        return StreamOutput(spark, root, QUARANTINE, trigger).append(
            invalid_df.select(*messages.columns, "verdict", "id")
        )

    supervise(
        {
            **{feed.name: partial(start_feed, feed) for feed in feeds},
            QUARANTINE: start_quarantine,
        }
    )


def read_verdicts(
    spark: SparkSession, root: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Read each message's verdict from the feed and quarantine directories."""

    def read_output(name: str) -> DataFrame:
        schema = "topic string, partition_no bigint, offset_no bigint, verdict string, id string"
        return StreamOutput(spark, root, name).read(schema)

    valid_dfs = [
        read_output(feed.topic).withColumns(
            {"topic": F.lit(feed.topic), "verdict": F.lit("ok")}
        )
        for feed in feeds
    ]
    return reduce(DataFrame.unionByName, valid_dfs, read_output(QUARANTINE))


def land_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid records, quarantine the rest, and return one row per message with its verdict."""
    root = new_scratch_path(spark, "validated-landing")
    land_validated(
        spark, archived_log(data_dir), root, trigger=AVAILABLE_NOW, strays=ANY_TOPIC
    )
    return read_verdicts(spark, root)
