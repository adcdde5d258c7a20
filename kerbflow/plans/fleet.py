"""Fleet analytics: usage rollups, active device estimates and vehicle attribute history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import VEHICLE
from kerbflow.functions.clock import utc_date
from kerbflow.functions.domains import in_range, plausible, tidy
from kerbflow.functions.expressions import evaluate_once, all_not_null
from kerbflow.functions.geo import CELL_COLUMNS, grid_cell
from kerbflow.operators.decoding import decode
from kerbflow.operators.lookups import lookup_join
from kerbflow.operators.positions import fixes
from kerbflow.operators.sequences import runs, with_running_aggregate
from kerbflow.sources.tables import read_history, read_messages
from kerbflow.storage.scratch import materialize, new_scratch_path, save
from kerbflow.storage.versioned import VersionedTable

_MODEL_LEVELS = ["fuel_type", "make", "model"]
# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_DEVICE_SKETCH_BITS = 14
_MAX_PRUNING_DAYS = 1000


class DailyRollup:
    """An incrementally maintained summary per device and day under `root`, equivalent to a full recompute.

    Distinct readings are stored alongside the summary because aggregates alone can't detect duplicates.
    Both tables are partitioned by day, and a load reads and rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.readings = VersionedTable(spark, f"{root}/readings", "day")
        self.summary = VersionedTable(spark, f"{root}/summary", "day")

    def load(self, vehicles: DataFrame) -> None:
        """Merge vehicle records into the summary. Rows that gain readings after the first load are marked `changed`."""
        load_no = self.readings.last_batch() + 1
        self.readings.append(
            self._unseen(vehicles).withColumn("load_no", F.lit(load_no)), load_no
        )

        # This also recovers any earlier load that failed between the two table writes.
        pending_readings = self.readings.read().filter(
            F.col("load_no") > self.summary.last_batch()
        )
        updates = pending_readings.groupBy("device_id", "day").agg(
            F.count("*").alias("readings"),
            F.avg("speed").alias("mean_speed"),
            F.max("speed").alias("max_speed"),
            (F.max("load_no") > 0).alias("changed"),
        )
        if self.summary.exists():
            partial_aggregates = updates.unionByName(
                _filter_to_matching_days(pending_readings, self.summary)
            )
            updates = partial_aggregates.groupBy("device_id", "day").agg(
                F.sum("readings").alias("readings"),
                (
                    F.sum(F.col("mean_speed") * F.col("readings")) / F.sum("readings")
                ).alias("mean_speed"),
                F.max("max_speed").alias("max_speed"),
                F.max("changed").alias("changed"),
            )
        self.summary.replace_partitions(updates, load_no)

    def _unseen(self, vehicles: DataFrame) -> DataFrame:
        dedup_keys = ["device_id", "timestamp", "speed"]
        valid_records = vehicles.filter(
            all_not_null("device_id", "timestamp") & in_range("speed")
        )
        incoming = (
            valid_records.select(*dedup_keys)
            .distinct()
            .withColumn("day", utc_date("timestamp"))
        )
        if not self.readings.exists():
            return incoming
        incoming = materialize(incoming, "readings")
        return incoming.join(
            _filter_to_matching_days(incoming, self.readings), dedup_keys, "left_anti"
        )


def _filter_to_matching_days(df: DataFrame, table: VersionedTable) -> DataFrame:
    """Prune `table` to the day partitions in `df`, or semi-join if there are too many (e.g. from clock skew)."""
    days = df.select("day").distinct()
    day_values = [row.day for row in days.take(_MAX_PRUNING_DAYS + 1)]
    if len(day_values) > _MAX_PRUNING_DAYS:
        return lookup_join(table.read(), days, ["day"], "left_semi")
    return table.read().filter(F.col("day").isin(day_values))


def roll_up_usage(vehicles: DataFrame) -> DataFrame:
    """Aggregate readings, devices, device-days and mean speed by fuel type, make and model, with subtotals.

    Records are pre-aggregated by device, day and model to reduce the number of rows the rollup expands.
    """
    device_days = (
        vehicles.filter(all_not_null("device_id", "timestamp"))
        .groupBy(*_MODEL_LEVELS, "device_id", utc_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.sum(plausible("speed")).alias("speed_sum"),
            F.count(plausible("speed")).alias("speeds"),
        )
    )
    # A zero-count seed row guarantees a grand total even for empty input.
    seed_row = vehicles.sparkSession.range(1).select(F.lit(0).alias("readings"))
    totals = (
        device_days.unionByName(seed_row, allowMissingColumns=True)
        .withColumns(
            {name: F.coalesce(tidy(name), F.lit("unknown")) for name in _MODEL_LEVELS}
        )
        .rollup(*_MODEL_LEVELS)
        .agg(
            F.sum("readings").alias("readings"),
            F.count_distinct("device_id").alias("devices"),
            F.count_distinct("device_id", "day").alias("device_days"),
            F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
        )
    )
    depth = sum(F.isnotnull(name).cast("int") for name in _MODEL_LEVELS)
    return totals.filter((F.col("readings") > 0) | (depth == 0)).select(
        depth.alias("depth"), "*"
    )


def build_attribute_history(vehicles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each device's reported make, model, year and fuel type."""
    attributes = ["make", "model", "year", "fuel_type"]
    vehicle = F.struct(
        *(
            tidy(name).alias(name) if name in _MODEL_LEVELS else name
            for name in attributes
        )
    )
    readings = (
        vehicles.filter(all_not_null("device_id", "timestamp") & in_range("year"))
        .withColumn("vehicle", evaluate_once(vehicle))
        .filter(all_not_null(*(f"vehicle.{name}" for name in attributes)))
        .groupBy("device_id", "timestamp")
        .agg(F.min("vehicle").alias("vehicle"))
    )
    attribute_runs = runs(
        readings,
        ["device_id"],
        ["vehicle"],
        lambda prev, curr: prev.vehicle == curr.vehicle,
    )
    periods = attribute_runs.select(
        "device_id",
        F.col("first.timestamp").alias("valid_from"),
        F.col("next.timestamp").alias("valid_to"),
        "first.vehicle.*",
    )
    versions = with_running_aggregate(
        materialize(periods, "periods"),
        "version",
        F.sum,
        F.lit(1),
        ["device_id"],
        "valid_from",
    )
    return versions.select(
        "device_id", "version", "valid_from", "valid_to", *attributes
    )


def sketch_devices(vehicles: DataFrame) -> DataFrame:
    """Compute the reading count and a mergeable HyperLogLog `sketch` of device ids per grid cell and day."""
    # Hash the ids first: HLL sketches ignore the empty string, which is a valid device id.
    sketch = F.hll_sketch_agg(F.xxhash64("device_id"), _DEVICE_SKETCH_BITS)
    by_cell_day = fixes(vehicles).groupBy(
        utc_date("timestamp").alias("day"), *grid_cell()
    )
    return by_cell_day.agg(F.count("*").alias("readings"), sketch.alias("sketch"))


def estimate_devices(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct devices per cell and day, per cell, per day and overall."""
    # A zero-count seed row guarantees an overall estimate even for empty input.
    seed_row = sketches.sparkSession.range(1).select(F.lit(0).alias("readings"))
    seeded = sketches.unionByName(seed_row, allowMissingColumns=True)
    estimates = seeded.groupingSets(
        [["day", *CELL_COLUMNS], CELL_COLUMNS, ["day"], []], "day", *CELL_COLUMNS
    ).agg(
        F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"),
        F.lit(["cell_day", "cell", "day", "all"])[
            F.grouping("day") + 2 * F.grouping("cell_lat")
        ].alias("grain"),
    )
    return estimates.filter("readings > 0 OR grain = 'all'").select(
        "grain", "day", *CELL_COLUMNS, "readings", "devices"
    )


def refresh_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily per-device summary from landed records, then refresh it from the vehicle topic."""
    rollup = DailyRollup(spark, new_scratch_path(spark, "daily-rollup"))
    rollup.load(read_history(spark, data_dir, VEHICLE))
    rollup.load(
        decode(
            read_messages(spark, data_dir), VEHICLE, ["device_id", "timestamp", "speed"]
        )
    )
    return rollup.summary.read()


def fleet_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fleet activity by fuel type, make and model, with subtotals."""
    return roll_up_usage(read_history(spark, data_dir, VEHICLE))


def vehicle_attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's vehicle attribute history as versions with validity periods."""
    return save(
        build_attribute_history(read_history(spark, data_dir, VEHICLE)),
        new_scratch_path(spark, "vehicle-versions"),
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active devices per cell and day, and at coarser grains, from stored HLL sketches."""
    sketches = sketch_devices(read_history(spark, data_dir, VEHICLE))
    return estimate_devices(save(sketches, new_scratch_path(spark, "device-sketches")))
