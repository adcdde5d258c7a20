"""Connected components by iterative graph contraction.

Each iteration merges nodes that are known to be connected and continues with the smaller graph of
merged groups. Leaders are chosen by a hash that is reseeded every iteration, so even a single long chain
shrinks by a constant fraction each time (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Tasks also run union-find on each bounded batch of edges, so a graph whose edges
mostly connect node ids that sort close together converges in one or two iterations.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.expressions import all_of
from kerbflow.operators.lookups import lookup_join
from kerbflow.operators.proximity import (
    BOX_KEYS,
    HOT_BOX_THRESHOLD,
    SpaceTimeGrid,
    ProximityThreshold,
)
from kerbflow.storage.scratch import materialize

# Sampling this many points per box is usually enough to find the box's edges.
PROBE_SAMPLE_SIZE = 32

# Once the remaining edges fit in one Arrow batch, a single task finishes them in one iteration.
_SINGLE_BATCH_LIMIT = 10_000
_POINT_COLUMNS = ["timestamp", "lat", "lon"]


def with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component`, which is equal for two rows if and only if a path connects their `node`s.

    `edges` has the string columns `one` and `other` and is treated as undirected.
    """
    leader_mappings = []
    edges = _drop_self_loops(edges)
    while edge_count := edges.count():
        partitioned = (
            edges.coalesce(1)
            if edge_count <= _SINGLE_BATCH_LIMIT
            else edges.repartitionByRange("one", "other")
        )
        leaders = materialize(
            _choose_leaders(partitioned, seed=len(leader_mappings)), "leaders"
        )
        leader_mappings.append(leaders)
        edges = _drop_self_loops(
            _replace_with_leaders(
                _replace_with_leaders(edges, "one", leaders), "other", leaders
            )
        )

    labelled = df.withColumn("component", F.col("node"))
    if not leader_mappings:
        return labelled
    final_leaders = reduce(
        lambda acc, mapping: _replace_with_leaders(mapping, "leader", acc),
        reversed(leader_mappings),
    )
    return _replace_with_leaders(labelled, "component", final_leaders)


def with_region(cells: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Add `component`, shared by grid cells that are connected through sides or corners.

    `axes` are the cell index columns, in any number of dimensions. `cells` is read three times.
    """

    def node_id_at(offsets: Sequence[int]) -> Column:
        return F.concat_ws(
            ",", *(F.col(axis) + offset for axis, offset in zip(axes, offsets))
        )

    # Adjacency is symmetric, so only half of each cell's neighbours need to be checked.
    origin = (0,) * len(axes)
    neighbours = F.array(
        *(
            node_id_at(offsets)
            for offsets in product((-1, 0, 1), repeat=len(axes))
            if offsets > origin
        )
    )
    nodes = cells.withColumn("node", node_id_at(origin))
    edges = nodes.select(
        F.col("node").alias("one"), F.explode(neighbours).alias("other")
    ).join(nodes.select(F.col("node").alias("other")), "other", "left_semi")
    return with_component(nodes, edges).drop("node")


def with_cluster(
    points: DataFrame,
    threshold: ProximityThreshold,
    same: Sequence[str] = (),
    scouts: int = PROBE_SAMPLE_SIZE,
) -> DataFrame:
    """Add `component`, shared by points connected through hops within `threshold` (single-linkage clustering).

    Only points with equal values in the `same` columns are linked. `points` is read several times.

    A dense cluster of n points has O(n^2) edges, which are never enumerated. Grid boxes are small enough that all
    points in a box are within `threshold` of each other, so boxes are the nodes, and one edge between two boxes
    is enough. Dense boxes are first linked using a sample of about `scouts` points each. All points are then
    compared, but only between boxes still in different components, which is rare in a dense cluster.
    """
    grid = SpaceTimeGrid(threshold.metres / math.sqrt(2) * 0.999, threshold.time)
    box_id = F.to_json(F.struct(*same, *reversed(BOX_KEYS)))
    bucketed = grid.with_home_box(points).select(*points.columns, box_id.alias("node"))
    distinct_points = bucketed.select("node", *same, *_POINT_COLUMNS).distinct()

    def build_probes(source_points: DataFrame) -> DataFrame:
        probes = grid.with_boxes_in_reach(source_points, threshold).select(
            F.col("node").alias("one"),
            box_id.alias("other"),
            F.struct(*_POINT_COLUMNS).alias("probe"),
        )
        return probes.where(F.col("one") < F.col("other"))

    if bucketed.groupBy("node").count().where(F.col("count") > scouts).isEmpty():
        return with_component(
            bucketed,
            _find_edges(build_probes(distinct_points), distinct_points, threshold),
        ).drop("node")

    boxes = materialize(
        distinct_points.groupBy("node").agg(F.count("*").alias("size")), "boxes"
    )
    distinct_points = materialize(
        lookup_join(distinct_points, boxes, ["node"]), "spots"
    )
    sampled_points = distinct_points.where(_box_salt(scouts) == 0)
    sampled_edges = _drop_self_loops(
        _find_edges(build_probes(sampled_points), sampled_points, threshold)
    )
    remaining_probes = _cross_component_probes(
        build_probes(distinct_points),
        materialize(with_component(boxes, sampled_edges), "boxes"),
    )
    remaining_edges = _find_edges(
        remaining_probes,
        distinct_points.withColumn("part", _box_salt(HOT_BOX_THRESHOLD)),
        threshold,
        ["other", "part"],
    )
    return with_component(bucketed, sampled_edges.unionByName(remaining_edges)).drop(
        "node"
    )


def _box_salt(points_per_salt: int) -> Column:
    return F.pmod(F.xxhash64(*_POINT_COLUMNS), F.ceil(F.col("size") / points_per_salt))


def _cross_component_probes(probes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return probes whose boxes are in different components, replicated for each salt (`part`) of the target box."""
    source_components = boxes.select(
        F.col("node").alias("one"), F.col("component").alias("own_component")
    )
    labelled = lookup_join(
        lookup_join(probes, source_components, ["one"]),
        boxes.withColumnRenamed("node", "other"),
        ["other"],
        "inner",
    )
    all_salts = F.explode(
        F.sequence(F.lit(0), F.ceil(F.col("size") / HOT_BOX_THRESHOLD) - 1)
    )
    return labelled.where(F.col("component") != F.col("own_component")).select(
        *probes.columns, all_salts.alias("part")
    )


def _find_edges(
    probes: DataFrame,
    points: DataFrame,
    threshold: ProximityThreshold,
    keys: Sequence[str] = ("other",),
) -> DataFrame:
    """Return an edge (`one`, `other`) for each probe within `threshold` of any point in the target box."""
    targets = points.withColumnRenamed("node", "other").select(
        F.struct(*keys).alias("place"), F.struct(*_POINT_COLUMNS).alias("target")
    )
    keys_match = all_of(F.col(key) == F.col("place")[key] for key in keys)
    join_condition = keys_match & threshold.holds(F.col("probe"), F.col("target"))
    return probes.join(targets, join_condition, "left_semi").select("one", "other")


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where(F.col("one") != F.col("other")).select("one", "other").distinct(),
        "edges",
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    lookup = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    return (
        lookup_join(df, lookup, [column])
        .withColumn(column, F.coalesce("_leader", column))
        .drop("_leader")
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    sorted_edges = edges.sortWithinPartitions("one", "other")
    hashed_edges = sorted_edges.withColumns(
        {f"{end}_lot": F.xxhash64(F.lit(seed), end) for end in ("one", "other")}
    )
    proposals = hashed_edges.mapInPandas(
        _propose_leaders, "node string, leader string, lot bigint"
    )
    return proposals.groupBy("node").agg(
        F.min(F.struct("lot", "leader"))["leader"].alias("leader")
    )


def _propose_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the node with the lowest hash (`lot`) in its connected component within the batch."""
    for batch in batches:
        node_ids = np.concatenate([batch["one"], batch["other"]])
        hashes = np.concatenate([batch["one_lot"], batch["other_lot"]])
        nodes = (
            pd.DataFrame({"node": node_ids, "lot": hashes})
            .drop_duplicates()
            .sort_values(["lot", "node"])
        )
        src, dst = np.split(pd.Index(nodes["node"]).get_indexer(node_ids), 2)

        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        yield nodes.assign(
            leader=nodes["node"].to_numpy()[root], lot=nodes["lot"].to_numpy()[root]
        )
