"""Tests comparing connected components, shortest paths and PageRank with single-machine reference implementations."""

import heapq
import math
import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from kerbflow.operators.cell_graph import (
    TILE_KEYS,
    compute_shortest_path_costs,
    assign_edges_to_tiles,
    page_rank,
)
from kerbflow.operators.components import with_component
from kerbflow.plans.network import cell_flow_rank, travel_time_to_destination
from kerbflow.session import default_settings
from tests.support import (
    assert_same_rows,
    brute_force_components,
    collect_components,
    query_rows,
)

CELL_SCHEMA = "cell_lat int, cell_lon int"
EDGE_SCHEMA = "from_lat int, from_lon int, to_lat int, to_lon int, weight double"


def dijkstra(goals, edges):
    incoming = defaultdict(list)
    for *coords, weight in edges:
        incoming[tuple(coords[2:])].append((tuple(coords[:2]), weight))
    costs = {}
    frontier = [(0.0, goal) for goal in sorted(goals)]
    while frontier:
        cost, cell = heapq.heappop(frontier)
        if cell not in costs:
            costs[cell] = cost
            for source, weight in incoming[cell]:
                heapq.heappush(frontier, (cost + weight, source))
    return costs


def power_iteration(cells, edges):
    cell_to_index = {cell: index for index, cell in enumerate(cells)}
    source, target = (
        np.array([cell_to_index[edge[offset : offset + 2]] for edge in edges])
        for offset in (0, 2)
    )
    weights = np.array([edge[4] for edge in edges])
    out_weights = np.bincount(source, weights, len(cells))
    scores = np.full(len(cells), 1 / len(cells))
    for _ in range(300):
        contributions = 0.85 * np.bincount(
            target, scores[source] * weights / out_weights[source], len(cells)
        )
        scores = contributions + (1 - contributions.sum()) / len(cells)
    return dict(zip(cells, scores.tolist()))


@pytest.fixture(scope="module")
def lattice():
    """Return a directed grid graph spanning four tiles around the origin, with sink nodes and disconnected components."""
    rng = random.Random(9)
    cells = list(product(range(-6, 6), repeat=2))
    adjacent_pairs = [
        (source, target)
        for source in cells
        for target in cells
        if 0 < math.dist(source, target) < 2
    ]
    return cells, [
        (*source, *target, rng.uniform(10, 120))
        for source, target in adjacent_pairs
        if rng.random() < 0.35
    ]


def test_shortest_paths_match_dijkstra_across_tile_boundaries(spark, lattice):
    cells, edges = lattice
    goals = {(4, 4), (5, 3)}
    costs = dijkstra(goals, edges)
    cells_df = spark.createDataFrame(
        [(*cell, cell in goals) for cell in cells], f"{CELL_SCHEMA}, goal boolean"
    )
    result_df = compute_shortest_path_costs(
        cells_df, spark.createDataFrame(edges, EDGE_SCHEMA), tile=2
    )
    assert 50 < len(costs) < len(cells)
    assert_same_rows(result_df, [(*cell, costs.get(cell)) for cell in cells])


def test_page_rank_matches_power_iteration_across_tile_boundaries(spark, lattice):
    cells, edges = lattice
    result_df = page_rank(
        spark.createDataFrame(cells, CELL_SCHEMA),
        spark.createDataFrame(edges, EDGE_SCHEMA),
        tile=4,
    )
    assert_same_rows(
        result_df,
        [(*cell, score) for cell, score in power_iteration(cells, edges).items()],
    )


@pytest.mark.parametrize("tables", ["large_sample", "awkward"])
def test_travel_time_to_destination_matches_dijkstra(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = query_rows(
        "-- uses: moves\nSELECT * EXCLUDE (seconds), avg(seconds) FROM moves GROUP BY ALL",
        data_dir,
    )
    cells = query_rows(
        """-- uses: track_points
        SELECT floor(lat * 500)::INT, floor(lon * 500)::INT, bool_or(lat >= 15.5980 AND lon >= 107.8584)
        FROM track_points GROUP BY ALL""",
        data_dir,
    )
    costs = dijkstra({cell[:2] for cell in cells if cell[2]}, edges)
    assert_same_rows(
        travel_time_to_destination(spark, data_dir),
        [(*cell[:2], costs.get(cell[:2])) for cell in cells],
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_cell_flow_rank_matches_power_iteration(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = query_rows(
        "-- uses: moves\nSELECT * EXCLUDE (seconds), count(*) FROM moves GROUP BY ALL",
        data_dir,
    )
    outflow, inflow = Counter(), Counter()
    for edge in edges:
        outflow[edge[:2]] += edge[4]
        inflow[edge[2:4]] += edge[4]
    scores = power_iteration(sorted({*outflow, *inflow}), edges)
    expected = [
        (*cell, outflow[cell], inflow[cell], score) for cell, score in scores.items()
    ]
    assert_same_rows(cell_flow_rank(spark, data_dir), expected)


def test_largest_tile_has_under_a_quarter_of_all_edges(spark, large_sample):
    edges = query_rows(
        "-- uses: moves\nSELECT * EXCLUDE (seconds), avg(seconds) FROM moves GROUP BY ALL",
        large_sample,
    )
    edge_counts_df = (
        assign_edges_to_tiles(spark.createDataFrame(edges, EDGE_SCHEMA))
        .groupBy(*TILE_KEYS)
        .count()
    )
    assert edge_counts_df.groupBy().max("count").first()[0] < len(edges) / 4


def test_connected_components_span_multiple_arrow_batches(spark):
    rng = random.Random(10)
    nodes = [f"n{index:04d}" for index in range(1500)]
    sorted_chain = pairwise(nodes[:500])
    shuffled_chain = pairwise(rng.sample(nodes[500:900], 400))
    star_edges = [(nodes[900], leaf) for leaf in nodes[900:1200]]
    sparse_edges = [tuple(rng.sample(nodes[1200:], 2)) for _ in range(120)]
    edges = [*sorted_chain, *shuffled_chain, *star_edges, *sparse_edges, *sparse_edges]

    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}
    ):
        nodes_df = spark.createDataFrame(nodes, "string").toDF("node")
        result_df = with_component(
            nodes_df, spark.createDataFrame(edges, ["one", "other"])
        )
    assert collect_components(result_df, "node") == brute_force_components(
        edges + [(node, node) for node in nodes]
    )
