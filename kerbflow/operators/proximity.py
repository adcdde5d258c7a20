"""Spatiotemporal proximity joins, implemented as equi-joins on grid boxes."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.clock import micros, micros_between, shifted, time_bucket
from kerbflow.functions.expressions import all_of
from kerbflow.functions.geo import METRES_PER_DEGREE, distance_km
from kerbflow.operators.lookups import lookup_join
from kerbflow.storage.scratch import materialize

BOX_KEYS = ["band", "sector", "slot"]
# Boxes with more targets than this are salted.
HOT_BOX_THRESHOLD = 2000
# Above this typical box occupancy, a finer grid saves more in comparisons than it costs in probe replication.
DENSE_BOX_THRESHOLD = 200

# Pad the search radius slightly so that rounding errors can't drop a pair exactly on the boundary.
_MARGIN = 1.000001
_BITS_PER_AXIS = 21
# A kNN search starts with a radius expected to contain this many times k targets, and then expands.
_OVERFETCH_FACTOR = 6
_RADIUS_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class ProximityThreshold:
    """Maximum distance and time difference between two rows, both inclusive."""

    metres: float
    time: timedelta

    @property
    def degrees(self) -> float:
        return self.metres / METRES_PER_DEGREE * _MARGIN

    def holds(self, left: Column, right: Column) -> Column:
        """Check whether two (timestamp, lat, lon) structs are within the threshold. Cheap predicates run first."""
        return (
            (
                F.abs(micros_between(left["timestamp"], right["timestamp"]))
                <= micros(self.time)
            )
            & (F.abs(left["lat"] - right["lat"]) <= self.degrees)
            & (distance_km(left, right) * 1000 <= self.metres)
        )


@dataclass(frozen=True)
class SpaceTimeGrid:
    """A spatiotemporal grid whose boxes are keyed by latitude band, longitude sector and time slot.

    Bands nearer the poles have fewer sectors, so no box is more than `metres` high or wide, and sectors
    wrap at the antimeridian. Rows must have `timestamp` and a valid `lat` and `lon`.
    """

    metres: float
    time: timedelta

    def with_home_box(self, df: DataFrame) -> DataFrame:
        """Add the `BOX_KEYS` columns for the box containing each row."""
        banded = df.withColumns(
            {
                "band": self._band(F.col("lat")),
                "slot": time_bucket("timestamp", self.time),
            }
        )
        return banded.withColumn(
            "sector", F.pmod(self._unwrapped_sector(F.col("lon")), self._sectors())
        )

    def with_boxes_in_reach(
        self, df: DataFrame, threshold: ProximityThreshold, look_back: bool = True
    ) -> DataFrame:
        """Explode each row to every box that may contain a match. Earlier slots are included only if `look_back`."""
        lat, lon = F.col("lat"), F.col("lon")
        south = F.greatest(lat - threshold.degrees, F.lit(-90.0))
        north = F.least(lat + threshold.degrees, F.lit(90.0))
        lon_radius = F.degrees(
            F.asin(math.sin(math.radians(threshold.degrees)) / F.cos(F.radians(lat)))
        )
        lon_radius = F.nanvl(lon_radius, F.lit(180.0))
        west = self._unwrapped_sector(lon - lon_radius)
        east = F.least(
            self._unwrapped_sector(lon + lon_radius), west + self._sectors() - 1
        )
        earliest = (
            shifted("timestamp", -threshold.time) if look_back else F.col("timestamp")
        )
        slots = F.sequence(
            time_bucket(earliest, self.time),
            time_bucket(shifted("timestamp", threshold.time), self.time),
        )
        return (
            df.withColumn(
                "band", F.explode(F.sequence(self._band(south), self._band(north)))
            )
            .withColumn("sector", F.explode(F.sequence(west, east)))
            .withColumn("sector", F.pmod("sector", self._sectors()))
            .withColumn("slot", F.explode(slots))
        )

    @property
    def _degrees(self) -> float:
        return self.metres / METRES_PER_DEGREE

    def _band(self, lat: Column) -> Column:
        return F.floor(lat / self._degrees)

    def _sectors(self) -> Column:
        widest_lat = (
            F.least(F.abs(F.col("band")), F.abs(F.col("band") + 1)) * self._degrees
        )
        return F.greatest(
            F.ceil(360 * F.cos(F.radians(widest_lat)) / self._degrees), F.lit(1)
        )

    def _unwrapped_sector(self, lon: Column) -> Column:
        return F.floor((lon + 180) / 360 * self._sectors())


def proximity_join(
    probes: DataFrame,
    targets: DataFrame,
    threshold: ProximityThreshold,
    look_back: bool = True,
    crowd: int = HOT_BOX_THRESHOLD,
    differing: str | None = None,
    same: Sequence[str] = (),
    dense: int = DENSE_BOX_THRESHOLD,
) -> DataFrame:
    """Return each probe-target pair within `threshold` exactly once, as `probe` and `target` structs.

    If `look_back` is false, only targets at or after the probe's timestamp match. `differing` names a column that
    must differ between the two, and `same` lists columns that must be equal. Probes are replicated to about four
    boxes, or up to 27 finer ones if typical box occupancy exceeds `dense`, so they should be the smaller side.
    Targets are scanned at least twice.

    A box with more than `crowd` targets is salted into buckets of about that size. AQE skew join handling
    would miss it, since the skew is in comparisons rather than bytes.
    """
    grid = _search_grid(threshold)
    typical_occupancy, max_occupancy = _measure_box_occupancy(
        _assign_boxes(targets, grid, same)
    )
    if typical_occupancy > dense:
        grid = SpaceTimeGrid(threshold.metres, threshold.time)
        _, max_occupancy = _measure_box_occupancy(_assign_boxes(targets, grid, same))

    keyed_probes = grid.with_boxes_in_reach(probes, threshold, look_back)
    keyed_probes = keyed_probes.select(
        _box_key(same).alias("box"), F.struct(*probes.columns).alias("probe")
    )
    keyed_targets = _assign_boxes(targets, grid, same)
    if max_occupancy <= crowd:
        candidates = keyed_probes.join(keyed_targets, "box")
    else:
        hot_boxes = materialize(
            keyed_targets.groupBy("box").count().filter(F.col("count") > crowd),
            "crowded-boxes",
        )
        candidates = _salted_box_join(
            keyed_probes, keyed_targets, hot_boxes, crowd, differing
        )

    probe, target = F.col("probe"), F.col("target")
    in_order = F.lit(True) if look_back else target["timestamp"] >= probe["timestamp"]
    values_differ = (
        F.lit(True) if differing is None else probe[differing] != target[differing]
    )
    keys_match = all_of(probe[name].eqNullSafe(target[name]) for name in same)
    return candidates.filter(
        in_order & values_differ & keys_match & threshold.holds(probe, target)
    ).select(probe, target)


def _salted_box_join(
    probes: DataFrame,
    targets: DataFrame,
    hot_boxes: DataFrame,
    crowd: int,
    differing: str | None,
) -> DataFrame:
    """Join on `box`, assigning each target in a hot box to one salt bucket and replicating probes to all buckets.

    A `differing` value (`owner`) with over `crowd` targets gets dedicated buckets, which probes with that value skip.
    """
    owner = F.col("owner")
    num_buckets = F.col("parts")
    targets = targets.withColumn(
        "owner", F.col("target")[differing] if differing else F.lit(None).cast("string")
    )
    owner_counts = (
        lookup_join(targets.drop("target"), hot_boxes, ["box"], "left_semi")
        .groupBy("box", "owner")
        .count()
    )
    salt_plan = owner_counts.groupBy(
        "box", F.when(F.col("count") > crowd, owner).alias("owner")
    )
    salt_plan = materialize(
        salt_plan.agg(F.ceil(F.sum("count") / crowd).alias("parts")), "box-parts"
    )

    targets = lookup_join(
        targets,
        salt_plan.filter(owner.isNotNull()).withColumnRenamed("parts", "own_parts"),
        ["box", "owner"],
    )
    targets = lookup_join(
        targets, salt_plan.filter(owner.isNull()).drop("owner"), ["box"]
    )
    # Include the partition ID in the hash so that duplicate targets don't all get the same salt.
    salt = F.pmod(
        F.xxhash64("target", F.spark_partition_id()),
        F.coalesce("own_parts", num_buckets, F.lit(1)),
    )
    salt_key = F.struct(
        F.when(F.isnotnull("own_parts"), owner).alias("owner"), salt.alias("number")
    )

    probes = lookup_join(probes, salt_plan, ["box"])
    if differing:
        probes = probes.filter(owner.isNull() | (owner != F.col("probe")[differing]))
    probes = probes.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.coalesce(num_buckets, F.lit(1)) - 1))
    )
    return probes.select("box", "probe", F.struct(owner, "number").alias("part")).join(
        targets.select("box", "target", salt_key.alias("part")), ["box", "part"]
    )


def knn_join(
    probes: DataFrame,
    targets: DataFrame,
    threshold: ProximityThreshold,
    k: int,
    tiebreak: Sequence[str],
) -> DataFrame:
    """Return each probe's `k` nearest targets within `threshold`, as `probe`, `target`, `metres` and `nearness`.

    Probes must be distinct. Targets are ranked by whole metres, then by `tiebreak`, and are scanned several times.

    With dense targets, nearly all pairs within the threshold would be discarded. In that case the search starts
    with a small radius and expands only for probes with fewer than `k` matches, which gives the same result.
    """

    def find_nearest(pending_probes: DataFrame, metres: float) -> DataFrame:
        pairs = proximity_join(
            pending_probes, targets, replace(threshold, metres=metres)
        )
        pairs = pairs.withColumn(
            "metres",
            F.round(distance_km(F.col("probe"), F.col("target")) * 1000).cast("int"),
        )
        # Spark applies the rank limit inside each task too, so only a few pairs per probe are shuffled.
        rank_window = Window.partitionBy("probe").orderBy(
            "metres", *(f"target.{name}" for name in tiebreak)
        )
        return pairs.withColumn("nearness", F.row_number().over(rank_window)).filter(
            F.col("nearness") <= k
        )

    results = []
    radius = _estimate_knn_radius(_OVERFETCH_FACTOR * k, targets, threshold)
    while 2 * radius < threshold.metres:
        # Search one extra metre to include every target whose distance rounds down to the radius.
        neighbours = materialize(
            find_nearest(probes, radius + 1).filter(F.col("metres") <= radius),
            "nearest",
        )
        completed_probes = neighbours.filter(F.col("nearness") == k).select("probe")
        results.append(neighbours.join(completed_probes, "probe", "left_semi"))
        probes = materialize(
            probes.join(
                completed_probes.select("probe.*"), probes.columns, "left_anti"
            ),
            "probes",
        )
        radius *= _RADIUS_GROWTH_FACTOR
    return reduce(
        DataFrame.unionByName, results, find_nearest(probes, threshold.metres)
    )


def _estimate_knn_radius(
    k: int, targets: DataFrame, threshold: ProximityThreshold
) -> int:
    """Estimate the radius, in whole metres, within which a typical target has `k` neighbours."""
    occupancy, _ = _measure_box_occupancy(
        _assign_boxes(targets, _search_grid(threshold))
    )
    radius = math.ceil(
        _search_grid(threshold).metres * math.sqrt(k / occupancy / math.pi)
    )
    # Targets may be clustered in a small part of their box, so refine the estimate on a finer grid.
    return (
        _estimate_knn_radius(k, targets, replace(threshold, metres=radius))
        if 2 * radius < threshold.metres
        else radius
    )


def _search_grid(threshold: ProximityThreshold) -> SpaceTimeGrid:
    return SpaceTimeGrid(4 * threshold.metres, 2 * threshold.time)


def _assign_boxes(
    targets: DataFrame, grid: SpaceTimeGrid, same: Sequence[str] = ()
) -> DataFrame:
    with_box = grid.with_home_box(targets)
    return with_box.select(
        _box_key(same).alias("box"), F.struct(*targets.columns).alias("target")
    )


def _measure_box_occupancy(keyed_targets: DataFrame) -> tuple[float, float]:
    """Return the typical (target-weighted mean) and maximum number of targets per box."""
    size = F.col("count").cast("double")
    return (
        keyed_targets.groupBy("box")
        .count()
        .agg(F.sum(size * size) / F.sum(size), F.max(size))
        .fillna(1.0)
        .first()
    )


def _box_key(same: Sequence[str]) -> Column:
    """Encode `BOX_KEYS` and `same` as one integer join key, which sorts much faster. Collisions only add comparisons."""
    band, sector, slot = (F.pmod(name, 1 << _BITS_PER_AXIS) for name in BOX_KEYS)
    packed_key = (
        F.shiftleft(F.shiftleft(slot, _BITS_PER_AXIS) + band, _BITS_PER_AXIS) + sector
    )
    return F.xxhash64(packed_key, *same) if same else packed_key
