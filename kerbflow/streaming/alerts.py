"""Streaming alerts: speeding in geofences, overdue incidents, and heavy-hitter devices per topic."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.feeds import EMERGENCY, FEEDS, VEHICLE, Feed
from kerbflow.functions.clock import shifted
from kerbflow.functions.domains import in_range, is_active_incident
from kerbflow.functions.expressions import is_finite
from kerbflow.operators.decoding import decode, decode_feeds
from kerbflow.operators.polygons import index_fences, join_fences
from kerbflow.operators.positions import filter_valid_positions
from kerbflow.sinks.outputs import StreamOutput, drain
from kerbflow.sources.tables import BROKER_SORT_KEYS, read_geofences
from kerbflow.storage.scratch import cached
from kerbflow.streaming.replay import run_in_broker_order, run_on_archive

RESOLUTION_DEADLINE = timedelta(minutes=30)
HEAVY_HITTER_FRACTION = 0.01


def start_speeding_alerts(
    messages: DataFrame, output: StreamOutput, fences: DataFrame
) -> StreamingQuery:
    """Append readings that exceed the lowest speed limit of the geofences containing them. The query is stateless."""
    offset_columns = ["partition_no", "offset_no"]
    readings = decode(
        messages,
        VEHICLE,
        ["device_id", "timestamp", "location", "speed"],
        keep=offset_columns,
    )
    # Fence structs are ordered by speed limit, then id, so the minimum is the strictest fence.
    fence_index = index_fences(
        fences.filter(is_finite(F.col("speed_limit"))).select(
            "speed_limit", "fence_id", "ring"
        )
    )
    exceeds_limit = F.col("speed") > F.col("fence.speed_limit")
    violations = join_fences(
        filter_valid_positions(readings.filter(in_range("speed"))),
        fence_index,
        exceeds_limit,
    )
    alerts = join_fences(
        violations.withColumnRenamed("fence", "broken"),
        fence_index,
        F.col("fence") < F.col("broken"),
        "left_anti",
    )
    return output.append(
        alerts.select(
            *offset_columns,
            "device_id",
            "timestamp",
            "speed",
            "broken.fence_id",
            "broken.speed_limit",
        )
    )


def start_overdue_alerts(
    messages: DataFrame, output: StreamOutput, deadline: timedelta = RESOLUTION_DEADLINE
) -> StreamingQuery:
    """Append each incident to the output table if the broker received no resolution for it within the deadline.

    Deadlines use the topic's broker time, so device clock skew has no effect. The state store tracks each
    incident's count of opening reports and its earliest resolution, so an incident opens only once. Pending
    incidents are kept in a side table that every batch checks, so they alert even if they get no further messages.
    """
    pending_table = output.side_table("pending")
    alert_table = output.table()

    def compute_pending(changes: DataFrame) -> DataFrame:
        now = F.timestamp_micros(
            F.lit(changes.agg(F.max(F.unix_micros("heard_at"))).first()[0]).cast(
                "bigint"
            )
        )
        new_incidents = changes.filter(
            F.col("opened_now") & F.isnotnull("incident_id")
        ).select(
            "incident_id",
            "opening.type",
            "opening.device_id",
            F.col("opening.broker_time").alias("opened_at"),
            shifted("opening.broker_time", deadline).alias("due_at"),
            F.lit(False).alias("overdue"),
        )
        pending = (
            pending_table.read_or_empty(new_incidents.schema)
            .filter(~F.col("overdue"))
            .unionByName(new_incidents)
        )
        resolutions = changes.select(
            F.col("incident_id").alias("resolved_id"), "resolved_at"
        )
        resolved_on_time = (F.col("resolved_id") == F.col("incident_id")) & (
            F.col("resolved_at") <= F.col("due_at")
        )
        unresolved = pending.join(resolutions, resolved_on_time, "left_anti")
        return unresolved.withColumn(
            "overdue", F.coalesce(F.col("due_at") < now, F.lit(False))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if pending_table.has_batch(batch_id):
            drain(batch_df)
        else:
            with cached(_incident_changes(batch_df)) as changes:
                pending_table.replace(compute_pending(changes), batch_id)
        alert_table.append(
            pending_table.read().filter("overdue").drop("overdue"), batch_id
        )

    return output.maintain(_totals_and_openings(messages), process_batch, "update")


def _totals_and_openings(messages: DataFrame) -> DataFrame:
    """Union the running aggregates of each incident in a micro-batch with that batch's opening reports."""
    reports = decode(
        messages,
        EMERGENCY,
        ["incident_id", "device_id", "status", "type"],
        keep=BROKER_SORT_KEYS,
    )
    totals = reports.groupBy("incident_id").agg(
        F.count_if(is_active_incident()).alias("openings_so_far"),
        F.min(F.when(F.col("status") == "Resolved", F.col("broker_time"))).alias(
            "resolved_at"
        ),
        F.max("broker_time").alias("heard_at"),
    )
    opening = F.struct(*BROKER_SORT_KEYS, "type", "device_id").alias("opening")
    return totals.unionByName(
        reports.filter(is_active_incident()).select("incident_id", opening),
        allowMissingColumns=True,
    )


def _incident_changes(batch_df: DataFrame) -> DataFrame:
    """Aggregate to one row per incident. `opened_now` is true if its first opening report is in this batch."""
    return batch_df.groupBy("incident_id").agg(
        *(F.min(name).alias(name) for name in ("opening", "resolved_at", "heard_at")),
        (
            (F.count("opening") > 0) & (F.count("opening") == F.max("openings_so_far"))
        ).alias("opened_now"),
    )


def start_heavy_senders(
    messages: DataFrame,
    output: StreamOutput,
    share: float = HEAVY_HITTER_FRACTION,
    feeds: Sequence[Feed] = FEEDS,
) -> StreamingQuery:
    """Maintain a table of heavy hitters: devices that send at least `share` of a topic's messages.

    Devices below half of `share` are never listed. The state is one frequent-items sketch per topic, whose size
    depends on `share` rather than on fleet size. With m counters, the error is at most 3.5/m of the total,
    which here is under a tenth of `share`.
    """
    senders = decode_feeds(messages, ["device_id"], ["topic"], feeds).filter(
        F.isnotnull("device_id")
    )
    top_k = F.call_function(
        "approx_top_k",
        F.col("device_id"),
        F.lit(round(2 / share)),
        F.lit(round(40 / share)),
    )
    topic_stats = senders.groupBy("topic").agg(
        top_k.alias("leaders"), F.count("*").alias("topic_total")
    )
    heavy_hitters = topic_stats.select(
        "topic", F.inline("leaders").alias("device_id", "messages"), "topic_total"
    ).filter(F.col("messages") >= 0.75 * share * F.col("topic_total"))
    return output.maintain(heavy_hitters, output.table().replace, "complete")


def stream_geofence_speeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle readings that exceed the speed limit of a geofence containing them."""
    job = partial(start_speeding_alerts, fences=read_geofences(spark, data_dir))
    return run_on_archive(spark, data_dir, job, "speeding_alerts").read()


def stream_overdue_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents that were not resolved within 30 minutes of their first report."""
    return (
        run_in_broker_order(
            spark, data_dir, [EMERGENCY], start_overdue_alerts, "overdue_alerts"
        )
        .table()
        .read()
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices that send approximately 1% or more of a topic's messages, using bounded memory."""
    return (
        run_on_archive(spark, data_dir, start_heavy_senders, "heavy_senders")
        .table()
        .read()
    )
