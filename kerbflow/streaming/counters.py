"""Delivery metrics per feed and micro-batch, collected in the same pass that writes the rows."""

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.feeds import Feed
from kerbflow.functions.expressions import all_null
from kerbflow.sinks.outputs import StreamOutput
from kerbflow.storage.files import Folder
from kerbflow.storage.manifests import LandedFiles

COUNTERS = ("messages", "payload_bytes", "undecoded", "without_time")

_OBSERVATION_NAME = "delivery"
_BATCHES_PER_FILE = 1000
_ENTRY_SCHEMA = ", ".join(
    [
        "feed string",
        *(f"{name} bigint" for name in ("batch_id", *COUNTERS, "latest_micros")),
    ]
)

_log = logging.getLogger(__name__)


def with_counters(records: DataFrame, feed: Feed) -> DataFrame:
    """Attach the counters as observed metrics, reported in each micro-batch's query progress.

    The decoded records must still have their `value` column. Adds `payload_bytes` so that the counters can
    also be recomputed from the landed files.
    """
    sized_df = records.withColumn("payload_bytes", F.octet_length("value"))
    return sized_df.observe(_OBSERVATION_NAME, *_counter_aggregates(feed))


def read_counters(spark: SparkSession, root: str) -> DataFrame:
    """Read all counter entries: `feed`, `batch_id`, the COUNTERS and `latest_time` (the batch's max event time)."""
    path = _counters_path(root)
    entries = spark.read.schema(_ENTRY_SCHEMA).json(
        [path] if Folder(spark, path).exists() else []
    )
    return entries.withColumn("latest_time", F.timestamp_micros("latest_micros")).drop(
        "latest_micros"
    )


class CounterLog:
    """Persists a feed's counters under `<root>/counters`, with one entry per batch and one file per 1,000 batches.

    The log survives restarts. Counters are reported after their batch is committed, so a crash in between can
    lose them. Missing counters are backfilled from the landed files as one entry under the last missing batch id.
    """

    def __init__(self, spark: SparkSession, root: str, feed: Feed):
        self._feed = feed
        self._folder = Folder(spark, _counters_path(root))
        self._landed = LandedFiles(spark, StreamOutput(spark, root, feed.topic).path)
        feed_files = [
            name
            for name in self._folder.children()
            if name.rpartition("-")[0] == feed.name
        ]
        entries = [
            json.loads(line)
            for name in feed_files[-1:]
            for line in self._folder.read_text(name).splitlines()
        ]
        self._recorded = entries[-1]["batch_id"] if entries else -1
        self._make_up(self._landed.last_batch())

    def record(self, query: StreamingQuery) -> None:
        """Log and persist the counters of the batches completed since the last call."""
        last_progress = query.lastProgress
        if last_progress is None or last_progress.batchId <= self._recorded:
            return
        for progress in query.recentProgress:
            counters = progress.observedMetrics.get(_OBSERVATION_NAME)
            if counters is not None and progress.batchId > self._recorded:
                self._make_up(progress.batchId - 1)
                self._store(progress.batchId, counters.asDict())

    def _make_up(self, batch_id: int) -> None:
        if batch_id <= self._recorded:
            return
        if uncounted_files := self._landed.names(batch_id) - self._landed.names(
            self._recorded
        ):
            records = self._landed.read(uncounted_files)
            if "payload_bytes" not in records.columns:
                records = records.withColumn("payload_bytes", F.lit(0))
            self._store(
                batch_id, records.agg(*_counter_aggregates(self._feed)).first().asDict()
            )

    def _store(self, batch_id: int, counters: dict) -> None:
        entry = json.dumps({"feed": self._feed.name, "batch_id": batch_id, **counters})
        file_name = f"{self._feed.name}-{batch_id // _BATCHES_PER_FILE:010d}.json"
        if self._folder.exists(file_name):
            self._folder.update_text(
                file_name, f"{self._folder.read_text(file_name)}\n{entry}"
            )
        else:
            self._folder.create_text(file_name, entry)
        self._recorded = batch_id
        _log.info("landed %s", entry)


def _counters_path(root: str) -> str:
    return f"{root.rstrip('/')}/counters"


def _counter_aggregates(feed: Feed) -> list[Column]:
    return [
        F.count("*").alias("messages"),
        F.coalesce(F.sum("payload_bytes"), F.lit(0)).alias("payload_bytes"),
        F.count_if(all_null(*feed.columns)).alias("undecoded"),
        F.count_if(F.isnull("timestamp")).alias("without_time"),
        F.max(F.unix_micros("timestamp")).alias("latest_micros"),
    ]
