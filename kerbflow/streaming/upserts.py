"""Streaming upserts into tables that hold one current row per device or incident.

Each row is aggregated using only min, max and sum. These are associative and commutative, so late records
and batch boundaries don't affect the result, and hot keys are partially aggregated before the shuffle.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.feeds import EMERGENCY, VEHICLE
from kerbflow.functions.domains import STATUSES
from kerbflow.functions.expressions import all_not_null
from kerbflow.operators.decoding import decode
from kerbflow.operators.positions import fixes
from kerbflow.sinks.outputs import StreamOutput
from kerbflow.sizing import task_rows
from kerbflow.sources.tables import BROKER_SORT_KEYS, read_history
from kerbflow.storage.scratch import cached
from kerbflow.storage.versioned import VersionedTable
from kerbflow.streaming.replay import run_on_archive


@dataclass(frozen=True)
class MergeSpec:
    """A table's merge key and the aggregate function for each non-key column.

    Keys are randomly distributed, so even a small batch touches every part of a large table. Updates are
    therefore written to a small `recent` layer and merged with the `settled` layer on read. The table is fully
    compacted only when it is small, or once the cumulative cost of rewriting `recent` is about that of compaction.
    """

    key: str
    merges: Mapping[str, Callable[[str], Column]]

    def upsert(
        self, table: VersionedTable, batch_df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Atomically upsert a batch into a table partitioned by `layer`."""
        with cached(self._merge(batch_df)) as changes:
            settled, recent = self._layers(
                table.read_or_empty(_with_layer(changes, "recent").schema)
            )
            pending = recent.unionByName(changes)
            if table.exists() and _can_defer_compaction(settled, recent, changes):
                table.replace_partitions(
                    _with_layer(self._merge(pending), "recent"), batch_id
                )
            else:
                table.replace(
                    _with_layer(self._merge(settled.unionByName(pending)), "settled"),
                    batch_id,
                )

    def read(self, table: VersionedTable) -> DataFrame:
        """Return the current row for each key."""
        settled, recent = self._layers(table.read())
        if recent.isEmpty():
            return settled
        changed = settled.join(recent, self.key, "left_semi").unionByName(recent)
        return settled.join(recent, self.key, "left_anti").unionByName(
            self._merge(changed)
        )

    def maintain(self, stream_df: DataFrame, output: StreamOutput) -> StreamingQuery:
        return output.maintain(stream_df, partial(self.upsert, output.table("layer")))

    def _merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.key).agg(
            *(agg_func(name).alias(name) for name, agg_func in self.merges.items())
        )

    @staticmethod
    def _layers(df: DataFrame) -> list[DataFrame]:
        return [
            df.filter(F.col("layer") == layer).drop("layer")
            for layer in ("settled", "recent")
        ]


def _with_layer(df: DataFrame, layer: str) -> DataFrame:
    return df.withColumn("layer", F.lit(layer))


def _can_defer_compaction(
    settled: DataFrame, recent: DataFrame, changes: DataFrame
) -> bool:
    """Return whether rewriting the recent layer is still cheaper than a full compaction.

    Growing a layer to r rows in batches of c, rewriting it each time, writes about r^2 / (2c) rows in total.
    """
    settled_count = settled.count()
    if settled_count <= task_rows(settled.sparkSession):
        return False
    change_count = changes.count()
    return (
        not change_count
        or (recent.count() + change_count) ** 2 / (2 * change_count) < settled_count
    )


_DEVICE_STATE = MergeSpec(
    "device_id", {"latest": F.max, "first_seen": F.min, "messages": F.sum}
)
_INCIDENT_REGISTER = MergeSpec(
    "incident_id", {"latest": F.max, "first_time": F.min, "ever_resolved": F.max}
)


def start_device_state(messages: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Start upserting each device's latest position and speed. Read the result with `read_device_state`."""
    columns = ["id", "device_id", "timestamp", "location", "speed", "direction"]
    updates = fixes(decode(messages, VEHICLE, columns, keep=BROKER_SORT_KEYS)).select(
        "device_id",
        F.struct(
            "timestamp", *BROKER_SORT_KEYS, "id", "lat", "lon", "speed", "direction"
        ).alias("latest"),
        F.col("timestamp").alias("first_seen"),
        F.lit(1).alias("messages"),
    )
    return _DEVICE_STATE.maintain(updates, output)


def read_device_state(output: StreamOutput) -> DataFrame:
    devices = _DEVICE_STATE.read(output.table())
    return devices.select("device_id", "latest.*", "first_seen", "messages").drop(
        *BROKER_SORT_KEYS
    )


def _to_register_entries(reports: DataFrame) -> DataFrame:
    # 'Resolved' sorts after 'Active', so it takes precedence when timestamps tie.
    return reports.filter(
        all_not_null("incident_id", "timestamp") & F.col("status").isin(*STATUSES)
    ).select(
        "incident_id",
        F.struct(
            F.col("timestamp").alias("last_time"), "status", "type", "description"
        ).alias("latest"),
        F.col("timestamp").alias("first_time"),
        (F.col("status") == "Resolved").alias("ever_resolved"),
    )


def start_incident_register(
    messages: DataFrame, output: StreamOutput, landed_reports: DataFrame | None = None
) -> StreamingQuery:
    """Start upserting one current row per incident. Read the result with `read_incident_register`.

    If the table doesn't exist yet, it is first backfilled from `landed_reports`, when provided.
    """
    table = output.table("layer")
    if landed_reports is not None and not table.exists():
        _INCIDENT_REGISTER.upsert(table, _to_register_entries(landed_reports))
    reports = decode(
        messages,
        EMERGENCY,
        ["incident_id", "timestamp", "status", "type", "description"],
    )
    return _INCIDENT_REGISTER.maintain(_to_register_entries(reports), output)


def read_incident_register(output: StreamOutput) -> DataFrame:
    return _INCIDENT_REGISTER.read(output.table()).select(
        "incident_id", "first_time", "latest.*", "ever_resolved"
    )


def upsert_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the vehicle topic and return each device's latest known position and speed."""
    return read_device_state(
        run_on_archive(spark, data_dir, start_device_state, "device_state")
    )


def upsert_incident_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the emergency topic with the landed reports and return each incident's current state."""
    job = partial(
        start_incident_register, landed_reports=read_history(spark, data_dir, EMERGENCY)
    )
    return read_incident_register(
        run_on_archive(spark, data_dir, job, "incident_register")
    )
