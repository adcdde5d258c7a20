"""Replay of stored data through a streaming job, for backfills or for testing a job before deployment."""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from kerbflow.feeds import Feed
from kerbflow.sinks.outputs import AVAILABLE_NOW, StreamOutput
from kerbflow.sizing import shuffle_partitions
from kerbflow.sources.messages import archived_log
from kerbflow.storage.files import Folder
from kerbflow.storage.scratch import new_scratch_path

StreamJob = Callable[[DataFrame, StreamOutput], StreamingQuery]

# The watermark only advances between batches, so this limits state store growth within a batch.
BATCH_ROWS_PER_TASK = 1_000_000

# Skip no-data micro-batches on intermediate runs, since the next batch will finalise the windows.
_INTERMEDIATE_BATCH_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def create_scratch_output(spark: SparkSession, name: str) -> StreamOutput:
    """Create an output in the shared scratch directory whose query stops after processing all available data."""
    return StreamOutput(spark, new_scratch_path(spark, name), name, AVAILABLE_NOW)


def replay_in_order(
    df: DataFrame,
    order_column: str,
    job: StreamJob,
    output: StreamOutput,
    batches: int = 3,
) -> None:
    """Replay `df` through a job in roughly equal `batches` (more if needed), in ascending order of `order_column`.

    Stored files are unordered, so the rows are first partitioned by batch under `<root>/inbox` in one pass
    without a shuffle. For each batch, the job is restarted from its checkpoint with that batch added to its
    input, so it never reads a partial batch. `order_column` must not contain nulls.
    """
    spark = df.sparkSession
    staging_path = f"{output.root}/inbox"
    sort_key = (
        F.unix_micros(order_column)
        if isinstance(df.schema[order_column].dataType, TimestampType)
        else F.col(order_column)
    )
    if boundaries := _compute_batch_boundaries(df, sort_key, batches):
        batch_index = F.size(
            F.filter(F.lit(boundaries), lambda boundary: boundary < sort_key)
        )
        df.withColumn("batch", batch_index).write.partitionBy("batch").parquet(
            staging_path
        )
    else:
        df.write.parquet(f"{staging_path}/batch=0")

    staged_names = Folder(spark, staging_path).children()
    batch_dirs = [
        name
        for batch_index in range(len(boundaries) + 1)
        if (name := f"batch={batch_index}") in staged_names
    ]
    for batch_count in range(1, len(batch_dirs) + 1):
        stream_df = spark.readStream.schema(df.schema).parquet(
            f"{staging_path}/{{{','.join(batch_dirs[:batch_count])}}}"
        )
        settings = (
            output.settings
            if batch_count == len(batch_dirs)
            else {**output.settings, **_INTERMEDIATE_BATCH_CONF}
        )
        job(stream_df, replace(output, settings=settings)).awaitTermination()


def _compute_batch_boundaries(
    df: DataFrame, sort_key: Column, batches: int
) -> list[int]:
    """Return the inclusive upper bound of `sort_key` for each batch except the last."""
    probabilities = [i / batches for i in range(1, batches + 1)]
    row_count, quantiles = df.agg(
        F.count("*"), F.percentile_approx(sort_key, probabilities, 100 * batches)
    ).first()
    required_batches = math.ceil(
        row_count / (BATCH_ROWS_PER_TASK * shuffle_partitions(df.sparkSession))
    )
    if required_batches > batches:
        return _compute_batch_boundaries(df, sort_key, required_batches)
    return sorted(set(quantiles[:-1])) if row_count else []


def run_in_broker_order(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed], job: StreamJob, name: str
) -> StreamOutput:
    """Run an order-dependent job over the feeds' archived messages, replayed in broker order."""
    output = create_scratch_output(spark, name)
    messages = archived_log(data_dir).read(spark, [feed.topic for feed in feeds])
    replay_in_order(messages, "broker_time", job, output)
    return output


def run_on_archive(
    spark: SparkSession, data_dir: str, job: StreamJob, name: str
) -> StreamOutput:
    """Run an order-independent job directly on the archived log, without staging a copy."""
    output = create_scratch_output(spark, name)
    job(archived_log(data_dir).stream(spark), output).awaitTermination()
    return output
