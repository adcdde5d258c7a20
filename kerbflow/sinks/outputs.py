"""The checkpointed output of one streaming query."""

import json
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from kerbflow.session import default_settings, is_local
from kerbflow.storage.files import Folder
from kerbflow.storage.scratch import temporary_tables
from kerbflow.storage.versioned import VersionedTable

# Keyword arguments of `DataStreamWriter.trigger`; None runs micro-batches back to back.
Trigger = Mapping[str, str | bool] | None
AVAILABLE_NOW: Trigger = {"availableNow": True}

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_SETTINGS = {
    # State grows with the fleet, so store it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a read before every write. State size in bytes is still reported.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle, so a hot device key doesn't send all its raw rows to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# A query copies the session's settings as it starts, and must not pick up those meant for another.
_QUERY_START_LOCK = Lock()


class CheckpointMismatch(RuntimeError):
    """Raised when an output doesn't match its checkpoint, so starting would lose or duplicate rows."""


def drain(batch_df: DataFrame) -> None:
    """Write a replayed micro-batch to the noop sink; stateful operators commit only when it is consumed."""
    batch_df.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class StreamOutput:
    """A streaming sink that writes rows to `<root>/data/<name>` and checkpoints to `<root>/checkpoints/<name>`.

    `settings` are Spark settings for this query only. Values already set on the session take precedence.
    """

    spark: SparkSession
    root: str
    name: str
    trigger: Trigger = None
    settings: Mapping[str, str] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.root.rstrip('/')}/data/{self.name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{self.name}"

    def query_id(self) -> str:
        """Return the unique query id from the checkpoint metadata. Available once the query has started."""
        return json.loads(Folder(self.spark, self.checkpoint).read_text("metadata"))[
            "id"
        ]

    def append(
        self, stream_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append a stream as Parquet, writing each batch exactly once."""
        folder = Folder(self.spark, self.path)
        self._check_pairing(
            has_output=folder.has_match("_spark_metadata/[0-9]*")
            or folder.has_match("[^_.]*")
        )
        return self.start(
            stream_df.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", self.path)
        )

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the rows appended by all committed batches."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def table(self, partition_column: str | None = None) -> VersionedTable:
        """Return the versioned table that `maintain` updates."""
        return VersionedTable(self.spark, self.path, partition_column)

    def side_table(
        self, name: str, partition_column: str | None = None
    ) -> VersionedTable:
        """Return an auxiliary state table that is stored under the checkpoint and shares its lifecycle."""
        return VersionedTable(
            self.spark, f"{self.checkpoint}/tables/{name}", partition_column
        )

    def maintain(
        self,
        stream_df: DataFrame,
        apply_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Update `table()` on each micro-batch. `apply_batch` must end by committing to it with the batch id.

        A batch replayed after a restart is skipped if it was already committed. Scratch tables are scoped to
        their batch.
        """
        table = self.table()
        self._check_pairing(has_output=table.has_batch(0))

        def apply_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                drain(batch_df)
            else:
                with temporary_tables(self.spark):
                    apply_batch(batch_df, batch_id)

        return self.start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(
                apply_idempotently
            )
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a writer of any format with this output's checkpoint, trigger and scheduler pool."""
        # Query names must be unique within a session, which may serve several roots.
        writer = writer.queryName(f"{self.name}_{zlib.crc32(self.root.encode()):08x}")
        if self.trigger:
            writer = writer.trigger(**self.trigger)
        context = self.spark.sparkContext
        previous_pool = context.getLocalProperty("spark.scheduler.pool")
        context.setLocalProperty("spark.scheduler.pool", previous_pool or self.name)
        try:
            with _QUERY_START_LOCK, default_settings(
                self.spark, {**self._usual_settings(), **self.settings}
            ):
                return writer.start(checkpointLocation=self.checkpoint)
        finally:
            context.setLocalProperty("spark.scheduler.pool", previous_pool)

    def _check_pairing(self, has_output: bool) -> None:
        """Raise `CheckpointMismatch` if the output and the checkpoint are inconsistent.

        A new checkpoint restarts batch ids at 0, and the sink silently skips ids it has already committed.
        """
        checkpoint = Folder(self.spark, self.checkpoint)
        if has_output and not checkpoint.has_match("offsets/[0-9]*"):
            raise CheckpointMismatch(
                f"{self.path} holds data, but {self.checkpoint} is a new checkpoint"
            )
        if not has_output and checkpoint.has_match("commits/[0-9]*"):
            raise CheckpointMismatch(
                f"{self.checkpoint} has finished batches, but {self.path} holds none"
            )

    def _usual_settings(self) -> dict[str, str]:
        if not is_local(self.spark):
            return _STATE_SETTINGS
        return {
            **_STATE_SETTINGS,
            # Within one JVM, queries can share compiled code.
            "spark.sql.artifact.isolation.enabled": "false",
            # In local mode, avoid the overhead of 200 state stores and a shell command per file rename.
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            ),
            "spark.sql.streaming.checkpointFileManagerClass": (
                f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
        }
