"""Forward streaming ticks until their device reaches the destination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.geo import DESTINATION, Destination
from kerbflow.operators.arrival import filter_before_arrival, find_first_arrivals
from kerbflow.operators.positions import with_position
from kerbflow.sinks.outputs import StreamOutput
from kerbflow.sources.tables import read_ticks
from kerbflow.streaming.replay import replay_in_order, create_scratch_output

_RECEIPT_ORDER_COLUMNS = ["tick_id"]


def filter_en_route_ticks(
    ticks: DataFrame, output: StreamOutput, destination: Destination
) -> DataFrame:
    """Return the batch's ticks received before their device's first arrival tick, with `lat` and `lon` added.

    The cutoff uses receipt order because emitted ticks can't be retracted. New arrivals are appended to a side
    table of the output, so a batch with no new arrivals writes nothing and replaying a batch is idempotent.
    Keyed state would send all ticks with a shared device id to a single task, whereas the join with this table is
    broadcast while the table is small and salted otherwise.
    """
    state_table = output.side_table("arrived")
    positions = with_position(ticks.filter(F.isnotnull("device_id")))
    arrivals = find_first_arrivals(positions, _RECEIPT_ORDER_COLUMNS, destination)
    recorded = state_table.read_or_empty(arrivals.schema).withColumnsRenamed(
        {"device_id": "known_id", "arrival": "known"}
    )
    is_recorded = (F.col("known_id") == F.col("device_id")) & (
        F.col("known") <= F.col("arrival")
    )
    if not (
        new_arrivals := arrivals.join(recorded, is_recorded, "left_anti")
    ).isEmpty():
        state_table.append(new_arrivals)
    cutoffs = (
        state_table.read_or_empty(arrivals.schema)
        .groupBy("device_id")
        .agg(F.min("arrival").alias("arrival"))
    )
    return filter_before_arrival(positions, cutoffs, _RECEIPT_ORDER_COLUMNS)


def start_arrival_cutoff(
    ticks: DataFrame, output: StreamOutput, destination: Destination = DESTINATION
) -> StreamingQuery:
    """Append the ticks selected by `filter_en_route_ticks` to the output table."""
    output_table = output.table()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_table.append(
            filter_en_route_ticks(batch_df, output, destination), batch_id
        )

    return output.maintain(ticks, process_batch)


def stream_arrival_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the pending ticks in receipt order and return those received before each device's arrival."""
    output = create_scratch_output(spark, "ticks_under_way")
    ticks = read_ticks(spark, data_dir).select(
        "tick_id", "device_id", "timestamp", "location"
    )
    replay_in_order(ticks, "tick_id", start_arrival_cutoff, output)
    return output.table().read().drop("location")
