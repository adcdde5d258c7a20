"""Build a sparse directed road graph from trip steps (transitions between nodes).

GPS positions are hundreds of metres apart, so many steps skip a node or cut a corner. Steps are therefore
processed sequentially, best supported first, and a step becomes a road segment only if the existing segments
provide no sufficiently short path between its endpoints. This is a greedy spanner, as in Stanojevic et al.,
"Robust road map inference through network alignment of trajectories", 2018.

The algorithm runs per map tile on distinct steps, whose count is bounded by tile area rather than traffic volume.
A node is a struct of `node_id`, `lat` and `lon`.
"""

import heapq
import math
from collections import defaultdict
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.geo import METRES_PER_DEGREE, grid_cell
from kerbflow.operators.components import with_component
from kerbflow.sizing import shuffle_partitions
from kerbflow.storage.scratch import materialize

STEP_KEYS = ["from_id", "to_id"]
SEGMENT_KEYS = ["tail_id", "head_id"]

MAX_SEGMENT_METRES = 1000
MAX_STEP_METRES = 2500
# Maximum ratio of a path's length to the straight-line length of its step.
MAX_DETOUR_FACTOR = 2.0
# Cost multiplier for traversing a segment against its only observed direction of travel.
WRONG_WAY_PENALTY = 1.25

TILE_KEYS = ["tile_lat", "tile_lon"]
_ROUTING_TILES_PER_DEGREE = 40
# A tile's margin covers every path that starts inside it. This minimum keeps adjacent tiles' results consistent.
_MIN_MARGIN_DEGREES = 0.023
_ROAD_BUCKETS_PER_TASK = 4

_AdjacencyMap = dict[int, dict[int, tuple[float, float]]]


def route_steps(steps: DataFrame) -> DataFrame:
    """Route each distinct step, returning one row per path segment with its `start_share` and `end_share` of the path.

    `steps` must have STEP_KEYS, the start `lat` and `lon`, `metres`, `traversals` and `is_evidence`, which marks
    candidate segments. Non-candidates can be much longer, so they are routed in a second pass with a wider margin
    that contains only the selected segments. Steps with no path are dropped.
    """
    steps = materialize(steps, "steps")
    candidates = steps.where("is_evidence")
    non_candidates = steps.where(~F.col("is_evidence"))
    paths = materialize(
        _route_steps(
            candidates.withColumn("is_segment", F.lit(False)), MAX_SEGMENT_METRES
        ),
        "ways",
    )
    endpoints = F.when(
        F.col("is_wrong_way"), F.array(*reversed(SEGMENT_KEYS))
    ).otherwise(F.array(*SEGMENT_KEYS))
    used_edges = paths.select(endpoints[0], endpoints[1]).toDF(*STEP_KEYS)
    second_pass = (
        candidates.join(used_edges, STEP_KEYS, "left_semi")
        .unionByName(non_candidates)
        .withColumn("is_segment", F.col("is_evidence"))
    )
    return paths.unionByName(_route_steps(second_pass, MAX_STEP_METRES)).drop(
        "is_wrong_way"
    )


def _route_steps(steps: DataFrame, max_step_metres: float) -> DataFrame:
    id_fields = [f"{name} bigint" for name in (*STEP_KEYS, *SEGMENT_KEYS)]
    schema = ", ".join(
        [
            *id_fields,
            "metres double, is_wrong_way boolean, start_share double, end_share double",
        ]
    )
    tiles = assign_steps_to_tiles(steps, max_step_metres).repartition(
        shuffle_partitions(steps.sparkSession), *TILE_KEYS
    )
    return tiles.groupBy(*TILE_KEYS).applyInPandas(_route_tile, schema)


def assign_steps_to_tiles(
    steps: DataFrame, max_step_metres: float = MAX_SEGMENT_METRES
) -> DataFrame:
    """Assign each step to its own tile, and replicate candidate segments to tiles whose margin contains them.

    The margin covers every allowed path for a step of up to `max_step_metres` that starts inside the tile.
    """
    radius_degrees = max_step_metres * (1 + MAX_DETOUR_FACTOR) / 2 / METRES_PER_DEGREE
    sine = math.sin(math.radians(radius_degrees)) / F.cos(F.radians("lat"))
    margins = {
        "lat": F.lit(radius_degrees),
        "lon": F.when(sine < 1, F.degrees(F.asin(sine))).otherwise(180.0),
    }

    def explode_tile_indices(axis: str) -> Column:
        margin = F.when(
            F.col("is_evidence"), F.greatest(margins[axis], F.lit(_MIN_MARGIN_DEGREES))
        ).otherwise(0.0)
        first, last = (
            F.floor((F.col(axis) + sign * margin) * _ROUTING_TILES_PER_DEGREE)
            for sign in (-1, 1)
        )
        return F.explode(F.sequence(first, last))

    return (
        steps.select("*", *grid_cell(_ROUTING_TILES_PER_DEGREE))
        .withColumn("tile_lat", explode_tile_indices("lat"))
        .withColumn("tile_lon", explode_tile_indices("lon"))
        .withColumn(
            "is_own",
            (F.col("tile_lat") == F.col("cell_lat"))
            & (F.col("tile_lon") == F.col("cell_lon")),
        )
    )


def _route_tile(steps: pd.DataFrame) -> pd.DataFrame:
    graph: _AdjacencyMap = defaultdict(dict)
    rows = []
    rank_cost = steps["metres"] ** 2 / steps["traversals"]
    ranked = steps.assign(
        doubt=rank_cost.where(steps["is_evidence"], math.inf)
    ).sort_values(["doubt", *STEP_KEYS])
    for step in ranked.itertuples():
        path = (
            []
            if step.is_segment
            else _shortest_path(
                graph, step.from_id, step.to_id, MAX_DETOUR_FACTOR * step.metres
            )
        )
        if step.is_evidence and len(path) <= 2:
            path = [step.from_id, step.to_id]
            graph[step.from_id][step.to_id] = (step.metres, 1.0)
            graph[step.to_id].setdefault(step.from_id, (step.metres, WRONG_WAY_PENALTY))
        if step.is_own and not step.is_segment:
            rows += [
                (step.from_id, step.to_id, tail, head, *graph[tail][head])
                for tail, head in pairwise(path)
            ]

    paths = pd.DataFrame(
        rows, columns=[*STEP_KEYS, *SEGMENT_KEYS, "metres", "factor"]
    ).astype({"metres": float})
    paths["is_wrong_way"] = paths.pop("factor") == WRONG_WAY_PENALTY
    lengths = paths.groupby(STEP_KEYS)["metres"]
    cumulative = lengths.cumsum()
    total = lengths.transform("sum")
    return paths.assign(
        start_share=(cumulative - paths["metres"]) / total, end_share=cumulative / total
    )


def _shortest_path(
    graph: _AdjacencyMap, source: int, target: int, max_cost: float
) -> list[int]:
    """Return the nodes of the lowest-cost path (Dijkstra), or an empty list if there is none within `max_cost`."""
    frontier, visited = [(0.0, [source])], set()
    while frontier:
        cost, path = heapq.heappop(frontier)
        if path[-1] == target:
            return path
        if path[-1] not in visited:
            visited.add(path[-1])
            for node, (metres, penalty) in graph[path[-1]].items():
                if node not in visited and cost + metres * penalty <= max_cost:
                    heapq.heappush(frontier, (cost + metres * penalty, [*path, node]))
    return []


def chain_segments(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each segment in `paths` with its `tail` and `head` nodes, `road_id` and offsets along the road in metres.

    A road is a directed chain of segments from one junction or dead end to the next. Roads are identified as
    connected components, then hashed into buckets of complete roads to order their segments.
    """

    def alias_nodes(endpoint: str) -> DataFrame:
        return nodes.select(
            F.col("node.node_id").alias(f"{endpoint}_id"), F.col("node").alias(endpoint)
        )

    segments = paths.groupBy(*SEGMENT_KEYS).agg(F.min("metres").alias("metres"))
    neighbours = (
        segments.select(*SEGMENT_KEYS)
        .union(segments.select(*reversed(SEGMENT_KEYS)))
        .distinct()
    )
    # A degree-2 node is not a junction, so the road continues to the neighbour the segment didn't come from.
    interior_nodes = (
        neighbours.groupBy("head_id")
        .agg(
            F.count("*").alias("degree"),
            F.min("tail_id").alias("one_side"),
            F.max("tail_id").alias("other_side"),
        )
        .where(F.col("degree") == 2)
    )
    next_id = F.when(
        F.col("tail_id") == F.col("one_side"), F.col("other_side")
    ).otherwise(F.col("one_side"))
    linked = segments.join(interior_nodes, "head_id", "left").select(
        *SEGMENT_KEYS,
        "metres",
        F.coalesce(next_id, "head_id").alias("onward_id"),
        F.concat_ws(">", *SEGMENT_KEYS).alias("node"),
    )
    linked = materialize(linked, "segments")
    successors = linked.select(
        F.col("node").alias("one"),
        F.concat_ws(">", "head_id", "onward_id").alias("other"),
    )
    bucket = F.pmod(
        F.xxhash64("component"),
        _ROAD_BUCKETS_PER_TASK * shuffle_partitions(paths.sparkSession),
    )
    chained = (
        with_component(linked, successors.where(F.col("onward_id") != F.col("head_id")))
        .groupBy(bucket)
        .applyInPandas(
            _chain_roads,
            "tail_id bigint, head_id bigint, metres double, road_id string, position int",
        )
    )
    road_window = Window.partitionBy("road_id").orderBy("position")
    return (
        chained.withColumn("end_metre", F.sum("metres").over(road_window))
        .withColumn("start_metre", F.lag("end_metre", default=0.0).over(road_window))
        .join(alias_nodes("tail"), "tail_id")
        .join(alias_nodes("head"), "head_id")
        .select(*SEGMENT_KEYS, "tail", "head", "road_id", "start_metre", "end_metre")
    )


def _chain_roads(segments: pd.DataFrame) -> pd.DataFrame:
    unvisited = {(row.tail_id, row.head_id): row for row in segments.itertuples()}
    successors = {(row.head_id, row.onward_id) for row in unvisited.values()}
    rows = []
    # Start from segments with no predecessor. Any segments left after traversing those roads form cycles.
    for first_edge in sorted(unvisited, key=lambda edge: (edge in successors, edge)):
        edge = first_edge
        while segment := unvisited.pop(edge, None):
            rows.append(
                (*edge, segment.metres, f"{first_edge[0]}>{first_edge[1]}", len(rows))
            )
            edge = (segment.head_id, segment.onward_id)
    return pd.DataFrame(rows, columns=[*SEGMENT_KEYS, "metres", "road_id", "position"])


def build_road_geometries(segments: DataFrame) -> DataFrame:
    """Aggregate chained segments into roads with endpoint IDs and coordinates, length and a `shape` polyline."""
    sorted_segments = F.array_sort(
        F.collect_list(F.struct("end_metre", "tail", "head"))
    )
    roads = segments.groupBy("road_id").agg(
        sorted_segments.alias("parts"), F.max("end_metre").alias("road_metres")
    )
    start = F.col("parts")[0]["tail"]
    end = F.element_at("parts", -1)["head"]
    vertices = F.array_prepend(F.col("parts.head"), start)
    return roads.select(
        "road_id",
        start["node_id"].alias("from_node"),
        end["node_id"].alias("to_node"),
        *(start[axis].alias(f"from_{axis}") for axis in ("lat", "lon")),
        *(end[axis].alias(f"to_{axis}") for axis in ("lat", "lon")),
        "road_metres",
        F.transform(vertices, lambda node: node.dropFields("node_id")).alias("shape"),
    )
