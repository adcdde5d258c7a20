"""Shortest paths and PageRank on a graph whose nodes are grid cells and whose edges are short.

Shuffling once per hop would take hundreds of shuffles. Instead the grid is partitioned into small square tiles,
each of which also holds the edges in a surrounding margin. In each superstep, every tile propagates its incoming
messages (`is_offer` rows) along its local edges, and sends those that leave the margin to the destination tile.
A message therefore advances at least one margin width per superstep. Iteration stops when no significant
messages remain.

Cells have the columns `cell_lat`, `cell_lon`; edges have `from_lat`, `from_lon`, `to_lat`, `to_lon` and `weight`.
There must be at most one edge per ordered pair of cells, and both endpoints must be among the cells.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kerbflow.functions.geo import CELL_COLUMNS
from kerbflow.sizing import shuffle_partitions
from kerbflow.storage.scratch import leaves_only_result, materialize

EDGE_KEYS = ["from_lat", "from_lon", "to_lat", "to_lon"]
TILE_KEYS = ["tile_lat", "tile_lon"]
TILE_SIZE = 14

# Number of supersteps chained lazily before the state is materialized and checked for convergence.
_ITERATIONS_PER_JOB = 6
# Once only this fraction of the incoming random walkers remains in a tile, they are deferred to the next superstep.
_STRAGGLER_FRACTION = 0.02
_STATE_SCHEMA = "tile_lat int, tile_lon int, cell_lat int, cell_lon int, amount double, is_offer boolean"


class _TileGraph(NamedTuple):
    """A tile's local subgraph. Cells are indexed, and those not `inside` its margin have no outgoing edges here."""

    inside: np.ndarray
    source: np.ndarray
    target: np.ndarray
    weight: np.ndarray


class _GraphAlgorithm(NamedTuple):
    """A per-cell reducer (`combine`), its identity value (`nothing`) and a per-tile propagation step (`follow`)."""

    combine: np.ufunc
    nothing: float
    follow: Callable[
        [np.ndarray, np.ndarray, _TileGraph], tuple[np.ndarray, np.ndarray]
    ]


def compute_shortest_path_costs(
    cells: DataFrame, edges: DataFrame, tile: int = TILE_SIZE
) -> DataFrame:
    """Return each cell's `cost`: the minimum path weight to a cell whose `goal` is true, or null if unreachable."""
    reversed_edges = edges.select(
        "to_lat", "to_lon", "from_lat", "from_lon", "weight"
    ).toDF(*EDGE_KEYS, "weight")
    goals = cells.filter("goal").withColumn("amount", F.lit(0.0))
    costs = _settle(
        goals,
        reversed_edges,
        _GraphAlgorithm(np.minimum, np.inf, _relax),
        -np.inf,
        tile,
    )
    return cells.select(*CELL_COLUMNS).join(
        costs.groupBy(*CELL_COLUMNS).agg(F.min("amount").alias("cost")),
        CELL_COLUMNS,
        "left",
    )


def page_rank(
    cells: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return each cell's weighted PageRank as `score`. Walkers at dangling nodes teleport to a random cell.

    Scores are proportional to the expected visit counts when one random walker starts in every cell and stops
    instead of teleporting. This formulation has no global term, so tiles can be processed independently.
    """
    out_weights = edges.groupBy("from_lat", "from_lon").agg(
        F.sum("weight").alias("leaving")
    )
    transitions = edges.join(out_weights, ["from_lat", "from_lon"]).withColumn(
        "weight", damping * F.col("weight") / F.col("leaving")
    )
    visits = _settle(
        cells.withColumn("amount", F.lit(1.0)),
        transitions,
        _GraphAlgorithm(np.add, 0.0, _propagate_visits),
        tolerance,
        tile,
    )
    total = visits.agg(F.sum("amount")).first()[0]
    return visits.groupBy(*CELL_COLUMNS).agg(
        (F.sum("amount") / (total or 1.0)).alias("score")
    )


def assign_edges_to_tiles(edges: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Replicate each edge to every tile that contains its source cell, including a margin of half a tile."""

    def explode_tile_indices(axis: str) -> Column:
        return F.explode(
            F.sequence(
                *(
                    _tile_index(F.col(f"from_{axis}") + sign * (tile // 2), tile)
                    for sign in (-1, 1)
                )
            )
        )

    weighted = edges.select(*EDGE_KEYS, F.col("weight").cast("double"))
    return weighted.withColumn("tile_lat", explode_tile_indices("lat")).withColumn(
        "tile_lon", explode_tile_indices("lon")
    )


def _relax(
    known: np.ndarray, offered: np.ndarray, graph: _TileGraph
) -> tuple[np.ndarray, np.ndarray]:
    cost = np.minimum(known, offered)
    improved = offered < known
    while improved.any():
        active = improved[graph.source]
        previous_cost = cost.copy()
        np.minimum.at(
            cost,
            graph.target[active],
            previous_cost[graph.source[active]] + graph.weight[active],
        )
        improved = cost < previous_cost
    return cost, np.where(~graph.inside & (cost < known), cost, np.inf)


def _propagate_visits(
    visits: np.ndarray, waiting: np.ndarray, graph: _TileGraph
) -> tuple[np.ndarray, np.ndarray]:
    threshold = _STRAGGLER_FRACTION * waiting.sum()
    while (active := waiting * graph.inside).sum() > threshold:
        visits = visits + active
        waiting = (
            waiting
            - active
            + np.bincount(
                graph.target, active[graph.source] * graph.weight, len(waiting)
            )
        )
    return visits, waiting


def _tile_index(cell_index: Column, tile: int) -> Column:
    return F.floor(cell_index / tile).cast("int")


@leaves_only_result
def _settle(
    offers: DataFrame,
    edges: DataFrame,
    problem: _GraphAlgorithm,
    negligible: float,
    tile: int,
) -> DataFrame:
    """Run supersteps until no pending message exceeds `negligible`, then return each tile's `amount` per cell."""

    def run_superstep(
        key: tuple, tile_state: pa.Table, tile_edges: pa.Table
    ) -> pa.Table:
        tile_key = np.array([part.as_py() for part in key])
        return (
            _run_tile_superstep(tile_key, tile_state, tile_edges, problem, tile)
            if tile_state["is_offer"].to_numpy().any()
            else tile_state
        )

    def group_by_tile(df: DataFrame) -> GroupedData:
        # Tiles are small but compute-heavy, so adaptive query execution must not coalesce their partitions.
        return df.repartition(shuffle_partitions(df.sparkSession), *TILE_KEYS).groupBy(
            *TILE_KEYS
        )

    edges_by_tile = group_by_tile(
        materialize(assign_edges_to_tiles(edges, tile), "cell-edges")
    )
    tile_columns = [
        _tile_index(F.col(axis), tile).alias(name)
        for axis, name in zip(CELL_COLUMNS, TILE_KEYS)
    ]
    state = offers.select(
        *tile_columns, *CELL_COLUMNS, "amount", F.lit(True).alias("is_offer")
    )
    while True:
        for _ in range(_ITERATIONS_PER_JOB):
            state = (
                group_by_tile(state)
                .cogroup(edges_by_tile)
                .applyInArrow(run_superstep, _STATE_SCHEMA)
            )
        state = materialize(state, "cell-values")
        if state.filter(F.col("is_offer") & (F.col("amount") > negligible)).isEmpty():
            return state.select(*CELL_COLUMNS, "amount")


def _run_tile_superstep(
    tile_key: np.ndarray,
    state: pa.Table,
    edges: pa.Table,
    problem: _GraphAlgorithm,
    tile: int,
) -> pa.Table:
    """Return the updated values, keyed by this tile, and the outgoing messages, each keyed by its cell's tile."""

    def get_coordinates(table: pa.Table, prefix: str) -> np.ndarray:
        return np.column_stack(
            [table[f"{prefix}_{axis}"].to_numpy() for axis in ("lat", "lon")]
        ).astype(np.int32)

    coordinates = np.concatenate(
        [
            get_coordinates(state, "cell"),
            get_coordinates(edges, "from"),
            get_coordinates(edges, "to"),
        ]
    )
    cells, indices = np.unique(coordinates.view(np.int64).ravel(), return_inverse=True)
    cells = cells.view(np.int32).reshape(-1, 2)
    cell_indices, source, target = np.split(
        indices, [len(state), len(state) + len(edges)]
    )
    inside = (
        ((cells - tile // 2) // tile <= tile_key)
        & (tile_key <= (cells + tile // 2) // tile)
    ).all(axis=1)

    amounts = np.full((2, len(cells)), problem.nothing)
    problem.combine.at(
        amounts,
        (state["is_offer"].to_numpy().astype(int), cell_indices),
        state["amount"].to_numpy(),
    )
    amounts = np.array(
        problem.follow(
            *amounts, _TileGraph(inside, source, target, edges["weight"].to_numpy())
        )
    )

    is_offer, cell_indices = np.nonzero(amounts != problem.nothing)
    tiles = np.where(is_offer[:, None], cells[cell_indices] // tile, tile_key).astype(
        np.int32
    )
    return pa.table(
        [
            *tiles.T,
            *cells[cell_indices].T,
            amounts[is_offer, cell_indices],
            is_offer == 1,
        ],
        state.column_names,
    )
