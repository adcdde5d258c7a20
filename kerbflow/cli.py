"""Ingest, publish, maintain and analyse vehicle telemetry on Spark."""

import argparse
import inspect
import json
import logging
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import astuple, replace
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbflow.catalog import jobs
from kerbflow.feeds import EMERGENCY, FEEDS, Feed, select_feeds
from kerbflow.functions.geo import DESTINATION, Destination
from kerbflow.plans.erasure import erase_from_archive, erase_from_landing
from kerbflow.plans.layout import backfill, compact, compacted_table
from kerbflow.plans.repairs import salvage
from kerbflow.session import build_session, run_concurrently
from kerbflow.sinks.outputs import (
    AVAILABLE_NOW,
    CheckpointMismatch,
    StreamOutput,
    Trigger,
)
from kerbflow.sinks.topics import FolderTarget, KafkaTarget, SizeLimit
from kerbflow.sources.messages import (
    KafkaSource,
    LogSource,
    require_broker_metadata,
    with_standard_topics,
)
from kerbflow.sources.tables import (
    TICK_SCHEMA,
    read_geofences,
    read_history,
    stream_table,
)
from kerbflow.storage.scratch import materialize
from kerbflow.streaming import (
    alerts,
    deduplication,
    enrichment,
    hazards,
    upserts,
    windows,
)
from kerbflow.streaming.landing import land, read_landed
from kerbflow.streaming.publishing import publish, republish, start_fan_out
from kerbflow.streaming.quarantine import QUARANTINE, land_validated
from kerbflow.streaming.reconciliation import reconcile
from kerbflow.streaming.sender import start_live_sender
from kerbflow.streaming.supervisor import FeedFailedError, supervise

# Streaming job name -> (start function, input feeds). None selects all feeds.
_STREAMING_JOBS = {
    "speed_windows": (windows.start_speed_windows, ["vehicle"]),
    "air_quality_alerts": (windows.start_air_quality_alerts, ["weather"]),
    "driving_sessions": (windows.start_driving_sessions, ["vehicle"]),
    "vehicle_gps": (windows.start_vehicle_gps_join, ["vehicle", "gps"]),
    "unique_records": (deduplication.start_deduplication, None),
    "device_state": (upserts.start_device_state, ["vehicle"]),
    "incident_register": (upserts.start_incident_register, ["emergency"]),
    "incident_weather": (enrichment.start_incident_weather, ["emergency", "weather"]),
    "overdue_alerts": (alerts.start_overdue_alerts, ["emergency"]),
    "hazard_warnings": (hazards.start_hazard_warnings, ["vehicle", "emergency"]),
    "speeding_alerts": (alerts.start_speeding_alerts, ["vehicle"]),
    "heavy_senders": (alerts.start_heavy_senders, None),
}

_log = logging.getLogger("kerbflow")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(jobs().items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if args.command == "live" and "speeding_alerts" in args.jobs and not args.tables:
        parser.error("speeding_alerts needs --tables, for the geofences")
    if args.command == "erase" and not (args.root or args.landed):
        parser.error("erase needs --root, --landed or both")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    try:
        args.run(build_session(f"kerbflow {args.command}"), args)
    except (FeedFailedError, CheckpointMismatch) as error:
        _log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0


def _cmd_land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest topics into typed Parquet folders, resuming from their checkpoints."""
    source = _build_source(args, paced=True)
    if args.validate:
        land_validated(
            spark,
            source,
            args.root,
            _resolve_feeds(args),
            _build_trigger(args),
            args.strays,
        )
    else:
        land(
            spark,
            source,
            args.root,
            _resolve_feeds(args),
            trigger=_build_trigger(args),
            counters=args.counters,
        )


def _cmd_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run streaming jobs on the topics under one supervisor."""

    def build_query_starter(name: str) -> Callable:
        start, feed_names = _STREAMING_JOBS[name]
        if name == "speeding_alerts":
            start = partial(start, fences=read_geofences(spark, args.tables))
        elif name == "incident_register" and args.tables:
            start = partial(
                start, landed_reports=read_history(spark, args.tables, EMERGENCY)
            )
        feeds = select_feeds(feed_names, _resolve_topics(args))
        messages = with_standard_topics(
            _build_source(args).stream(spark, [feed.topic for feed in feeds]), feeds
        )
        return partial(
            start,
            require_broker_metadata(messages),
            StreamOutput(spark, args.root, name, _build_trigger(args)),
        )

    supervise({name: build_query_starter(name) for name in args.jobs})


def _cmd_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish stored ticks as one record per feed, until each device reaches the destination."""
    ticks = spark.read.schema(TICK_SCHEMA).parquet(args.ticks)
    print(
        json.dumps(
            publish(
                ticks,
                _build_target(args),
                Destination(*args.destination),
                _resolve_feeds(args),
            )
        )
    )


def _cmd_send(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream ticks from a folder to the topics until each device reaches the destination, and print totals per topic."""
    ticks = stream_table(spark, args.ticks, TICK_SCHEMA, paced=True)
    output = StreamOutput(spark, args.root, "deliveries", _build_trigger(args))
    destination = Destination(*args.destination)
    supervise(
        {
            "ticks": partial(
                start_live_sender,
                ticks,
                output,
                _build_target(args),
                destination,
                _resolve_feeds(args),
            )
        }
    )
    if output.table().exists():
        totals = (
            output.table()
            .read()
            .groupBy("topic")
            .pivot("outcome", ["delivered", "refused"])
            .sum("records")
        )
        print(json.dumps([row.asDict() for row in totals.fillna(0).collect()]))


def _cmd_fan_out(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split all ticks that are added to a folder into messages in <root>/data/topics, for `land` to read."""
    ticks = stream_table(spark, args.ticks, TICK_SCHEMA, paced=True)
    output = StreamOutput(spark, args.root, "topics", _build_trigger(args))
    supervise({"ticks": partial(start_fan_out, ticks, output, _resolve_feeds(args))})


def _cmd_republish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Republish landed records to their topics."""
    print(
        json.dumps(
            republish(
                partial(read_landed, spark, args.landed),
                _build_target(args),
                _resolve_feeds(args),
            )
        )
    )


def _cmd_salvage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover quarantined records and republish them to their topics for normal ingestion."""
    rejected = LogSource(StreamOutput(spark, args.landed, QUARANTINE).path).read(spark)
    records = materialize(
        salvage(rejected, select_feeds(topics=_resolve_topics(args))), "salvaged"
    )
    print(
        json.dumps(
            republish(
                lambda feed: records.filter(records.feed == feed.name),
                _build_target(args),
                _resolve_feeds(args),
            )
        )
    )


def _cmd_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a range of broker dates in batch mode."""
    source = _build_source(args)
    if isinstance(source, KafkaSource):
        source = source.since(datetime.combine(args.first_day, time.min, UTC))
    date_range = args.first_day, args.last_day or args.first_day
    run_concurrently(
        spark,
        lambda feed: backfill(
            source.read(spark, [feed.topic]), args.root, *date_range, [feed]
        ),
        _resolve_feeds(args),
    )


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact landed feeds into a few files per event date, and print the superseded folders for manual removal."""
    run_concurrently(
        spark,
        lambda feed: compact(read_landed(spark, args.landed, feed), args.root, feed),
        _resolve_feeds(args),
    )
    for feed in _resolve_feeds(args):
        _print_lines(compacted_table(spark, args.root, feed).unused_folders())


def _cmd_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase devices' records from compacted and landed feeds, and print the superseded files for manual removal."""
    erasure_requests = spark.read.text(args.devices).toDF("device_id")
    for feed in _resolve_feeds(args):
        if args.root:
            _print_lines(
                erase_from_archive(
                    compacted_table(spark, args.root, feed), erasure_requests
                )
            )
        if args.landed:
            _print_lines(erase_from_landing(args.landed, feed, erasure_requests))


def _cmd_reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the records that are missing or duplicated in the landed data, and print their count."""
    messages = _build_source(args).read(
        spark, [feed.topic for feed in _resolve_feeds(args)]
    )
    print(reconcile(messages, args.landed, args.output, _resolve_feeds(args)).count())


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job over the stored tables."""
    result: DataFrame = jobs()[args.job](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _print_lines(lines: Sequence[str]) -> None:
    for line in lines:
        print(line)


def _resolve_topics(args: argparse.Namespace) -> dict[str, str]:
    return {
        feed.name: os.environ.get(f"{feed.name.upper()}_TOPIC", feed.topic)
        for feed in FEEDS
    } | dict(args.topic)


def _resolve_feeds(args: argparse.Namespace) -> list[Feed]:
    return select_feeds(args.feeds, _resolve_topics(args))


def _build_source(
    args: argparse.Namespace, paced: bool = False
) -> KafkaSource | LogSource:
    options = dict(args.option)
    return (
        LogSource(args.log, options, paced)
        if args.log
        else KafkaSource(args.kafka, options, paced)
    )


def _build_target(args: argparse.Namespace) -> KafkaTarget | FolderTarget:
    target = (
        FolderTarget(args.log)
        if args.log
        else KafkaTarget(args.kafka, dict(args.option))
    )
    return replace(
        target,
        limit=SizeLimit(
            args.max_payload or target.limit.payload_bytes, args.max_string
        ),
    )


def _build_trigger(args: argparse.Namespace) -> Trigger:
    if args.once:
        return AVAILABLE_NOW
    return {"processingTime": args.every} if args.every else None


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not '{text}'")
    return name, value


def _add_topic_options(
    command: argparse.ArgumentParser, choose_feeds: bool = True
) -> None:
    repeatable_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    command.add_argument(
        "--topic",
        metavar="FEED=TOPIC",
        help="default: $<FEED>_TOPIC or <feed>_data",
        **repeatable_kwargs,
    )
    command.add_argument(
        "--option",
        metavar="NAME=VALUE",
        help="passed to the connector",
        **repeatable_kwargs,
    )
    if choose_feeds:
        command.add_argument(
            "--feeds",
            nargs="+",
            choices=[feed.name for feed in FEEDS],
            help="default: all",
        )


def _add_broker_options(command: argparse.ArgumentParser) -> None:
    servers = os.environ.get("KAFKA_BOOTSTRAP_SERVERS")
    broker_group = command.add_mutually_exclusive_group(required=not servers)
    broker_group.add_argument(
        "--kafka",
        metavar="SERVERS",
        default=servers,
        help="default: $KAFKA_BOOTSTRAP_SERVERS",
    )
    broker_group.add_argument(
        "--log",
        metavar="PATH",
        help="a Parquet folder of messages in place of a broker",
    )


def _add_target_options(command: argparse.ArgumentParser) -> None:
    _add_broker_options(command)
    command.add_argument(
        "--max-payload",
        type=int,
        metavar="BYTES",
        help="set larger records aside; Kafka: 1000000",
    )
    command.add_argument(
        "--max-string",
        type=int,
        metavar="BYTES",
        help="set records with a longer string aside",
    )


def _add_journey_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--ticks", required=True, help="Parquet table of ticks")
    command.add_argument(
        "--destination",
        nargs=2,
        type=float,
        metavar=("LAT", "LON"),
        default=astuple(DESTINATION),
    )


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--root", required=True, help="folder for data/ and checkpoints/"
    )
    trigger_group = command.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--once", action="store_true", help="stop after catching up"
    )
    trigger_group.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; default: batches back to back",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_sets: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_sets:
            add_options(command)
        return command

    command = add_command(
        "land", _cmd_land, _add_broker_options, _add_topic_options, _add_stream_options
    )
    mode_group = command.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--counters",
        action="store_true",
        help="log and store counters per feed and batch",
    )
    mode_group.add_argument(
        "--validate", action="store_true", help="send bad messages to a quarantine"
    )
    command.add_argument(
        "--strays",
        type=re.compile,
        metavar="PATTERN",
        help="further topics for the quarantine",
    )

    command = add_command("live", _cmd_live, _add_broker_options, _add_stream_options)
    _add_topic_options(command, choose_feeds=False)
    command.add_argument("jobs", nargs="+", choices=list(_STREAMING_JOBS))
    command.add_argument(
        "--tables", help="stored tables, for geofences and landed incident reports"
    )

    add_command(
        "publish",
        _cmd_publish,
        _add_target_options,
        _add_topic_options,
        _add_journey_options,
    )
    add_command(
        "send",
        _cmd_send,
        _add_target_options,
        _add_topic_options,
        _add_journey_options,
        _add_stream_options,
    )

    command = add_command(
        "fan-out", _cmd_fan_out, _add_topic_options, _add_stream_options
    )
    command.add_argument(
        "--ticks", required=True, help="Parquet folder that ticks are added to"
    )

    command = add_command(
        "republish", _cmd_republish, _add_target_options, _add_topic_options
    )
    command.add_argument("--landed", required=True, help="the --root of `land`")

    command = add_command(
        "salvage", _cmd_salvage, _add_target_options, _add_topic_options
    )
    command.add_argument(
        "--landed", required=True, help="the --root of `land --validate`"
    )

    command = add_command(
        "backfill", _cmd_backfill, _add_broker_options, _add_topic_options
    )
    command.add_argument("--root", required=True, help="folder for one table per feed")
    command.add_argument("--first-day", required=True, type=date.fromisoformat)
    command.add_argument(
        "--last-day", type=date.fromisoformat, help="default: the first day"
    )

    command = add_command("compact", _cmd_compact, _add_topic_options)
    command.add_argument("--landed", required=True, help="the --root of `land`")
    command.add_argument("--root", required=True, help="folder for one table per feed")

    command = add_command("erase", _cmd_erase, _add_topic_options)
    command.add_argument("--root", help="the --root of `compact`")
    command.add_argument("--landed", help="the --root of `land`, which must be stopped")
    command.add_argument(
        "--devices", required=True, help="text file with one device id per line"
    )

    command = add_command(
        "reconcile", _cmd_reconcile, _add_broker_options, _add_topic_options
    )
    command.add_argument("--landed", required=True, help="the --root of `land`")
    command.add_argument(
        "--output", required=True, help="a new folder for the differing records"
    )

    command = add_command("run", _cmd_run)
    command.add_argument(
        "job", choices=sorted(jobs()), metavar="JOB", help="see `jobs`"
    )
    command.add_argument("--tables", required=True, help="folder of <table>.parquet")
    command.add_argument(
        "--output", help="a new folder for the result; default: show its first rows"
    )

    subparsers.add_parser("jobs", help="List the jobs that `run` takes.")
    return parser
