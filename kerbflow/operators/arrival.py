"""Truncate each device's journey at its first arrival at the destination."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.expressions import all_not_null
from kerbflow.functions.geo import DESTINATION, Destination
from kerbflow.operators.lookups import lookup_join
from kerbflow.operators.positions import with_position
from kerbflow.storage.scratch import materialize_if_large


def find_first_arrivals(
    readings: DataFrame, order_by: Sequence[str], destination: Destination
) -> DataFrame:
    """Return `arrival` per arriving device: the `order_by` columns of its first reading at the destination."""
    return (
        readings.filter(destination.reached())
        .groupBy("device_id")
        .agg(F.min(F.struct(*order_by)).alias("arrival"))
    )


def filter_before_arrival(
    readings: DataFrame, arrivals: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Keep readings strictly before their device's arrival, and all readings of devices that never arrive."""
    is_en_route = F.col("arrival").isNull() | (F.struct(*order_by) < F.col("arrival"))
    return (
        lookup_join(readings, arrivals, ["device_id"])
        .filter(is_en_route)
        .drop("arrival")
    )


def truncate_at_arrival(
    readings: DataFrame,
    order_by: Sequence[str] = ("timestamp",),
    destination: Destination = DESTINATION,
) -> DataFrame:
    """Drop each device's readings at or after its first arrival, and add `lat` and `lon`.

    Readings with a null device id or `order_by` column are dropped. No sort is needed: arrivals are
    pre-aggregated to one row per device, and the readings are shuffled only if that is too large to broadcast.
    """
    valid_readings = readings.filter(all_not_null("device_id", *order_by))
    arrivals = materialize_if_large(
        find_first_arrivals(with_position(valid_readings), order_by, destination),
        "arrivals",
    )
    return with_position(filter_before_arrival(valid_readings, arrivals, order_by))
