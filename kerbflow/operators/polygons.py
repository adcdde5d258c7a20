"""Point-in-polygon joins between positions and geofences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.expressions import clamp, is_finite
from kerbflow.storage.scratch import materialize

_STRIPS_PER_DEGREE = 500


def index_fences(fences: DataFrame) -> DataFrame:
    """Build the spatial index for `join_fences`: one row per fence and latitude strip, with the edges crossing it.

    Fences with fewer than three vertices or with a null or non-finite coordinate are dropped. The index is
    materialized so that Spark uses its actual size when choosing between a broadcast and a shuffle join.
    """
    ring = F.col("ring")
    is_valid = (F.size(ring) >= 3) & F.forall(
        ring, lambda vertex: is_finite(vertex["lat"]) & is_finite(vertex["lon"])
    )
    next_vertices = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    ring_edges = F.zip_with(
        ring,
        next_vertices,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    edges = fences.filter(is_valid).select(
        F.struct(*fences.drop("ring").columns).alias("fence"), F.inline(ring_edges)
    )

    # Horizontal edges never cross an eastward ray, so they can be dropped.
    strips = F.sequence(_strip(F.col("start.lat")), _strip(F.col("end.lat")))
    index = (
        edges.filter(F.col("start.lat") != F.col("end.lat"))
        .withColumn("_strip", F.explode(strips))
        .groupBy("_strip", "fence")
        .agg(
            F.min(F.least("start.lon", "end.lon")).alias("_west"),
            F.max(F.greatest("start.lon", "end.lon")).alias("_east"),
            F.collect_list(F.struct("start", "end")).alias("_edges"),
        )
    )
    return materialize(index, "fence-index")


def join_fences(
    points: DataFrame,
    index: DataFrame,
    condition: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join each point to the indexed fences containing (`lat`, `lon`), using the even-odd rule in the lat-lon plane.

    Adds `fence`, a struct of all fence columns except `ring`. `condition` is an optional extra join predicate,
    evaluated before the point-in-polygon test. `points` may be a streaming DataFrame.
    """
    lat, lon = F.col("lat"), F.col("lon")

    def intersects_eastward_ray(edge: Column) -> Column:
        start, end = edge["start"], edge["end"]
        crossing_lon = start["lon"] + (lat - start["lat"]) * (
            end["lon"] - start["lon"]
        ) / (end["lat"] - start["lat"])
        return ((start["lat"] > lat) != (end["lat"] > lat)) & (lon < crossing_lon)

    in_bounds = (_strip(lat) == F.col("_strip")) & lon.between(
        F.col("_west"), F.col("_east")
    )
    is_candidate = in_bounds if condition is None else in_bounds & condition
    in_polygon = F.size(F.filter("_edges", intersects_eastward_ray)) % 2 == 1
    return points.join(index, is_candidate & in_polygon, how).drop(
        "_strip", "_west", "_east", "_edges"
    )


def _strip(lat: Column) -> Column:
    return F.floor(clamp(lat, -90.0, 90.0) * _STRIPS_PER_DEGREE)
