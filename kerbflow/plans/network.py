"""A directed graph of observed vehicle moves between fine-grained grid cells."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import VEHICLE
from kerbflow.functions.clock import seconds_between
from kerbflow.functions.geo import CELL_COLUMNS, DESTINATION, Destination, grid_cell
from kerbflow.operators.cell_graph import (
    EDGE_KEYS,
    compute_shortest_path_costs,
    page_rank,
)
from kerbflow.operators.positions import track_points
from kerbflow.operators.sequences import with_neighbours
from kerbflow.sources.tables import read_history
from kerbflow.storage.scratch import materialize

STREET_CELLS_PER_DEGREE = 500
MOVE_SECONDS_RANGE = (10, 120)
MAX_MOVE_CELLS = 5


def filter_plausible_legs(linked_points: DataFrame) -> DataFrame:
    """Keep points at a plausible time and distance from `previous`, adding the EDGE_KEYS columns and `seconds`."""
    legs = linked_points.select(
        "*",
        *grid_cell(STREET_CELLS_PER_DEGREE, "from", "previous.lat", "previous.lon"),
        *grid_cell(STREET_CELLS_PER_DEGREE, "to"),
        seconds_between("previous.timestamp", "timestamp").alias("seconds"),
    )
    return legs.filter(
        F.col("seconds").between(*MOVE_SECONDS_RANGE)
        & (_cell_distance() <= MAX_MOVE_CELLS)
    )


def find_moves(points: DataFrame) -> DataFrame:
    """Return the plausible legs that start and end in different cells."""
    return filter_plausible_legs(
        with_neighbours(points, ["device_id"], ["lat", "lon"])
    ).filter(_cell_distance() > 0)


def _cell_distance() -> Column:
    return F.greatest(
        F.abs(F.col("to_lat") - F.col("from_lat")),
        F.abs(F.col("to_lon") - F.col("from_lon")),
    )


def compute_time_to_destination(
    points: DataFrame, destination: Destination = DESTINATION
) -> DataFrame:
    """Compute each visited cell's shortest time to the destination, weighting edges by mean move duration."""
    points = materialize(points, "track-points")
    cells = points.groupBy(*grid_cell(STREET_CELLS_PER_DEGREE)).agg(
        F.max(destination.reached()).alias("goal")
    )
    edges = find_moves(points).groupBy(*EDGE_KEYS).agg(F.avg("seconds").alias("weight"))
    return compute_shortest_path_costs(cells, edges).withColumnRenamed(
        "cost", "seconds_to_goal"
    )


def rank_cells(points: DataFrame) -> DataFrame:
    """Compute the outgoing and incoming move counts and the PageRank of each cell in the move graph."""
    edges = materialize(
        find_moves(points).groupBy(*EDGE_KEYS).agg(F.count("*").alias("weight")),
        "moves",
    )
    outgoing = edges.select("from_lat", "from_lon", "weight", F.lit(0))
    incoming = edges.select("to_lat", "to_lon", F.lit(0), "weight")
    cells = (
        outgoing.union(incoming)
        .toDF(*CELL_COLUMNS, "moves_out", "moves_in")
        .groupBy(*CELL_COLUMNS)
        .agg(F.sum("moves_out").alias("moves_out"), F.sum("moves_in").alias("moves_in"))
    )
    return cells.join(page_rank(cells, edges), CELL_COLUMNS)


def travel_time_to_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest driving time from each visited cell to the destination."""
    return compute_time_to_destination(
        track_points(read_history(spark, data_dir, VEHICLE))
    )


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank grid cells by their centrality in the city's traffic graph."""
    return rank_cells(track_points(read_history(spark, data_dir, VEHICLE)))
