"""Curated tables built from the landed feeds: deduplication, upserts, snapshot offloading and feed joins."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import FEEDS, TRAFFIC, VEHICLE, WEATHER, Feed
from kerbflow.functions.expressions import all_not_null
from kerbflow.operators.decoding import decode
from kerbflow.operators.lookups import lookup_join
from kerbflow.sources.tables import (
    BROKER_SORT_KEYS,
    read_history,
    read_messages,
    union_feeds,
)
from kerbflow.storage.scratch import (
    materialize,
    materialize_if_large,
    new_scratch_path,
    save,
)
from kerbflow.storage.versioned import VersionedTable

# Columns each feed contributes to a joined tick, in tie-break order for conflicting records.
_TICK_COLUMNS_BY_FEED = {
    "vehicle": ["location", "speed"],
    "gps": ["speed AS gps_speed", "vehicle_type"],
    "traffic": ["camera_id"],
    "weather": ["temperature", "weather_condition", "air_quality_index"],
    "emergency": ["incident_id", "status", "type"],
}


def get_latest_per_id(records: DataFrame) -> DataFrame:
    """Return the latest record per non-null id, with its total (`copies`) and distinct (`versions`) row counts.

    Timestamp ties are broken by the greatest remaining columns, so the result is independent of input order.
    """
    sort_cols = ["timestamp", *records.drop("id", "timestamp").columns]
    versions = records.filter(F.isnotnull("id")).groupBy(*records.columns).count()
    latest = versions.groupBy("id").agg(
        F.max(F.struct(*sort_cols)).alias("winner"),
        F.sum("count").alias("copies"),
        F.count("*").alias("versions"),
    )
    return latest.select("*", "winner.*").select(*records.columns, "copies", "versions")


def deduplicate(records: DataFrame, root: str) -> DataFrame:
    """Write deduplicated records to `<root>/unique` and return them. Quarantine null ids in `<root>/without_id`."""
    save(records.filter(F.isnull("id")), f"{root}/without_id")
    return save(get_latest_per_id(records), f"{root}/unique")


def upsert_messages(table: VersionedTable, messages: DataFrame, feed: Feed) -> None:
    """Atomically upsert the latest message per id into a feed's table.

    The message replaces all existing rows with that id. The `action` column records this upsert's outcome
    for each row: 'updated', 'inserted' or 'kept'.
    """
    decoded = decode(messages, feed, keep=BROKER_SORT_KEYS).filter(F.isnotnull("id"))
    latest = decoded.groupBy("id").agg(
        F.max_by(F.struct(*feed.columns), F.struct(*BROKER_SORT_KEYS)).alias("record")
    )
    changes = materialize(latest.select("record.*"), "changes")

    existing = table.read().select(*feed.columns)
    changed_ids = changes.select("id")
    unchanged = lookup_join(existing, changed_ids, ["id"], "left_anti").withColumn(
        "action", F.lit("kept")
    )
    matched_ids = lookup_join(
        existing.select("id"), changed_ids, ["id"], "left_semi"
    ).distinct()
    upserts = changes.join(
        matched_ids.withColumn("action", F.lit("updated")), "id", "left"
    )
    table.replace(unchanged.unionByName(upserts.fillna({"action": "inserted"})))


def offload(traffic: DataFrame, root: str) -> DataFrame:
    """Write distinct snapshots to `<root>/snapshots`, and records referencing them by hash to `<root>/traffic`.

    Returns the traffic table without snapshot payloads. Payloads are shuffled only to build the snapshot store,
    after map-side deduplication; the join for the traffic table only moves hashes.
    """
    snapshot = F.nullif("snapshot", F.lit(""))
    size_bytes = F.octet_length(snapshot).cast("bigint")
    hashed = traffic.withColumns(
        {"snapshot_hash": F.sha2(snapshot, 256), "snapshot_bytes": size_bytes}
    )
    distinct_snapshots = (
        hashed.filter(snapshot.isNotNull())
        .groupBy("snapshot_hash")
        .agg(F.any_value("snapshot").alias("snapshot"), F.count("*").alias("uses"))
    )
    snapshot_store = save(distinct_snapshots, f"{root}/snapshots")
    traffic_metadata = materialize_if_large(hashed.drop("snapshot"), "slim-traffic")
    return save(
        lookup_join(
            traffic_metadata, snapshot_store.drop("snapshot"), ["snapshot_hash"]
        ),
        f"{root}/traffic",
    )


def join_feeds_by_tick(read_feed: Callable[[Feed], DataFrame]) -> DataFrame:
    """Join the feeds into one wide row per device and timestamp, with a record count for each feed.

    A single aggregation over the unioned feeds replaces four outer joins and avoids fan-out from duplicates.
    """

    def project_feed(feed: Feed) -> DataFrame:
        values = F.struct(*map(F.expr, _TICK_COLUMNS_BY_FEED[feed.name]))
        return read_feed(feed).select("device_id", "timestamp", values.alias(feed.name))

    names = [feed.name for feed in FEEDS]
    ticks = (
        union_feeds(project_feed)
        .filter(all_not_null("device_id", "timestamp"))
        .groupBy("device_id", "timestamp")
        .agg(
            *(F.count(name).alias(f"{name}_rows") for name in names),
            *(F.max(name).alias(name) for name in names),
        )
    )
    return ticks.select("*", *(f"{name}.*" for name in names)).drop(*names)


def deduplicate_vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landed vehicle records by id, dropping retries and conflicting versions."""
    return deduplicate(
        read_history(spark, data_dir, VEHICLE), new_scratch_path(spark, "vehicles")
    )


def merge_new_weather_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert resent, corrected and new records into a copy of the landed weather table."""
    table = VersionedTable(spark, new_scratch_path(spark, "weather"))
    table.replace(read_history(spark, data_dir, WEATHER))
    upsert_messages(table, read_messages(spark, data_dir), WEATHER)
    return table.read()


def offload_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic table with its snapshots offloaded to a content-addressed store."""
    return offload(
        read_history(spark, data_dir, TRAFFIC), new_scratch_path(spark, "offloaded")
    )


def rejoin_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the five landed feeds on device and timestamp, showing which records are missing."""
    return save(
        join_feeds_by_tick(lambda feed: read_history(spark, data_dir, feed)),
        new_scratch_path(spark, "ticks"),
    )
