"""Streaming hazard warnings for vehicles near an unresolved incident."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.feeds import EMERGENCY, VEHICLE
from kerbflow.functions.clock import shifted
from kerbflow.functions.domains import is_active_incident
from kerbflow.functions.geo import distance_km
from kerbflow.operators.asof import asof_join
from kerbflow.operators.positions import filter_valid_positions
from kerbflow.operators.proximity import ProximityThreshold, proximity_join
from kerbflow.sinks.outputs import StreamOutput
from kerbflow.sources.tables import BROKER_SORT_KEYS
from kerbflow.streaming.landing import WATERMARK_DELAY
from kerbflow.streaming.replay import run_in_broker_order
from kerbflow.streaming.windows import decode_on_time_records

# The warning radius around a hazard, and how long after its report the hazard expires.
HAZARD_REACH = ProximityThreshold(500, timedelta(minutes=30))

_READING_KEY_COLUMNS = ["partition_no", "offset_no", "device_id", "timestamp"]


def start_hazard_warnings(
    messages: DataFrame, output: StreamOutput, reach: ProximityThreshold = HAZARD_REACH
) -> StreamingQuery:
    """Maintain a table of vehicle readings near a hazard, each matched to its nearest hazard.

    A hazard is an active report, valid until its incident is resolved or the report expires. Late records are
    dropped, so a reading's `stage` is 'provisional' until broker time passes it by the watermark delay, and
    then 'final'. Each batch processes its own records plus the retained state: provisional readings and the
    reports that can affect them. All other state is evicted. Messages must arrive in broker order.
    """
    state_table = output.side_table("recent")
    warning_table = output.table("stage")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not state_table.has_batch(batch_id):
            new_records = _extract_batch_records(batch_df)
            previous_state = state_table.read_or_empty(new_records.schema)
            reading_expiry = F.when(F.col("kind") == "reading", F.col("timestamp"))
            is_expired = reading_expiry.otherwise(
                shifted("timestamp", reach.time)
            ) <= _event_time_watermark(previous_state)
            state_table.replace(
                previous_state.filter(~is_expired).unionByName(new_records), batch_id
            )
        state = state_table.read()
        stage = F.when(
            F.col("timestamp") <= _event_time_watermark(state), "final"
        ).otherwise("provisional")
        warning_table.append(
            _build_hazard_warnings(state, reach).withColumn("stage", stage),
            batch_id,
            superseding="provisional",
        )

    return output.maintain(
        messages.filter(F.col("topic").isin(VEHICLE.topic, EMERGENCY.topic)),
        process_batch,
    )


def _extract_batch_records(batch_df: DataFrame) -> DataFrame:
    """Return the union of the batch's readings, hazards and resolutions, labelled by `kind`."""
    readings = filter_valid_positions(
        decode_on_time_records(batch_df, VEHICLE, ["device_id", "location"]).filter(
            F.isnotnull("device_id")
        )
    )
    reports = decode_on_time_records(
        batch_df, EMERGENCY, ["incident_id", "location", "status", "type"]
    ).filter(F.isnotnull("incident_id"))
    hazards = filter_valid_positions(reports.filter(is_active_incident()))
    resolutions = reports.filter(F.col("status") == "Resolved")
    return (
        readings.withColumn("kind", F.lit("reading"))
        .unionByName(
            hazards.withColumn("kind", F.lit("hazard")), allowMissingColumns=True
        )
        .unionByName(
            resolutions.withColumn("kind", F.lit("resolution")),
            allowMissingColumns=True,
        )
        .select(
            "kind",
            *BROKER_SORT_KEYS,
            "device_id",
            "incident_id",
            "timestamp",
            "lat",
            "lon",
        )
    )


def _event_time_watermark(records: DataFrame) -> Column:
    """Return the event time up to which no more on-time records can arrive."""
    max_broker_micros = records.agg(F.max(F.unix_micros("broker_time"))).first()[0]
    return shifted(
        F.timestamp_micros(F.lit(max_broker_micros).cast("bigint")), -WATERMARK_DELAY
    )


def _build_hazard_warnings(records: DataFrame, reach: ProximityThreshold) -> DataFrame:
    def select_by_kind(kind: str, *columns: str) -> DataFrame:
        return records.filter(F.col("kind") == kind).select(*columns)

    # Negate the timestamps so that the backward as-of join finds each hazard's next resolution.
    hazards = _negate_timestamps(
        select_by_kind("hazard", "incident_id", "timestamp", "lat", "lon").distinct()
    )
    resolutions = _negate_timestamps(
        select_by_kind("resolution", "incident_id", "timestamp").withColumn(
            "at", F.col("timestamp")
        )
    )
    joined_df = _negate_timestamps(
        asof_join(hazards, resolutions, F.col("at"), reach.time, key="incident_id")
    )
    hazard_intervals = joined_df.withColumn(
        "until", F.least("observed", shifted("timestamp", reach.time))
    )

    pairs = proximity_join(
        hazard_intervals,
        select_by_kind("reading", *_READING_KEY_COLUMNS, "lat", "lon"),
        reach,
        look_back=False,
    )
    distance_metres = (
        F.round(distance_km(F.col("probe"), F.col("target")) * 1000)
        .cast("int")
        .alias("metres")
    )
    return (
        pairs.filter(F.col("target.timestamp") < F.col("probe.until"))
        .groupBy(*(f"target.{name}" for name in _READING_KEY_COLUMNS))
        .agg(F.min(F.struct(distance_metres, "probe.incident_id")).alias("nearest"))
        .select(*_READING_KEY_COLUMNS, "nearest.incident_id", "nearest.metres")
    )


def _negate_timestamps(df: DataFrame) -> DataFrame:
    return df.withColumn("timestamp", F.timestamp_micros(-F.unix_micros("timestamp")))


def stream_hazard_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed vehicle reading within 500 metres of an unresolved incident, with the nearest incident."""
    output = run_in_broker_order(
        spark, data_dir, [VEHICLE, EMERGENCY], start_hazard_warnings, "hazard_warnings"
    )
    return output.table().read().drop("stage")
