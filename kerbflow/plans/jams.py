"""Traffic jam detection: spatiotemporal regions where several vehicles moved well below the local baseline speed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import VEHICLE
from kerbflow.functions.clock import micros, time_bucket
from kerbflow.functions.domains import is_moving
from kerbflow.functions.geo import CELL_COLUMNS, grid_cell
from kerbflow.operators.components import with_region
from kerbflow.operators.positions import fixes
from kerbflow.sources.tables import read_history
from kerbflow.storage.scratch import materialize

JAM_SLOT = timedelta(minutes=30)
JAM_SPEED_RATIO = 0.75
MIN_JAM_DEVICES = 2


def find_jams(
    vehicles: DataFrame,
    speed_ratio: float = JAM_SPEED_RATIO,
    slot_duration: timedelta = JAM_SLOT,
) -> DataFrame:
    """Return one row per jam with its origin cell, start and end time, extent and mean speed.

    A grid cell is jammed in a time slot if at least MIN_JAM_DEVICES moved in it and their mean speed is below
    `speed_ratio` times the cell's overall mean. Each device counts once per cell and slot, so a single slow or
    high-volume device can't trigger a jam. Jammed cells adjacent in space and time are merged into one jam.
    """
    bin_keys = ["slot", *CELL_COLUMNS]
    device_speeds = (
        fixes(vehicles.filter(is_moving()))
        .groupBy(
            time_bucket("timestamp", slot_duration).alias("slot"),
            *grid_cell(),
            "device_id",
        )
        .agg(F.avg("speed").alias("speed"))
    )
    bins = materialize(
        device_speeds.groupBy(*bin_keys).agg(
            F.count("*").alias("passes"), F.sum("speed").alias("speeds")
        ),
        "boxes",
    )
    mean_speed = F.sum("speeds") / F.sum("passes")
    baseline_speed_sum = F.col("passes") * F.col("usual_speed")
    jammed_bins = bins.join(
        bins.groupBy(*CELL_COLUMNS).agg(mean_speed.alias("usual_speed")), CELL_COLUMNS
    ).filter(
        (F.col("passes") >= MIN_JAM_DEVICES)
        & (F.col("speeds") < speed_ratio * baseline_speed_sum)
    )

    jams = with_region(materialize(jammed_bins, "jammed-boxes"), bin_keys).groupBy(
        "component"
    )
    return jams.agg(
        *(F.min(F.struct(*bin_keys))[name].alias(name) for name in CELL_COLUMNS),
        F.timestamp_micros(F.min("slot") * micros(slot_duration)).alias("start_time"),
        F.timestamp_micros((F.max("slot") + 1) * micros(slot_duration)).alias(
            "end_time"
        ),
        F.count_distinct(*CELL_COLUMNS).alias("cells"),
        F.sum("passes").alias("passes"),
        mean_speed.alias("mean_speed"),
        (F.sum("speeds") / F.sum(baseline_speed_sum)).alias("speed_ratio"),
    ).drop("component")


def traffic_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect traffic jams in the vehicle history, tracking each from its origin cell until it clears."""
    return find_jams(read_history(spark, data_dir, VEHICLE))
