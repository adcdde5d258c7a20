"""Scratch space on shared storage, where intermediate results outlive any executor."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from kerbflow.session import default_settings, is_local
from kerbflow.sizing import fits_broadcast
from kerbflow.storage.files import Folder

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SCRATCH_FOLDER_LOCK = Lock()
_RUN_PREFIX = f"run-{uuid4().hex[:12]}-"

_temporary_tables: ContextVar[list[str] | None] = ContextVar(
    "temporary_tables", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    configured = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    with _SCRATCH_FOLDER_LOCK:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kerbflow-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder."""
    return f"{get_scratch_root(spark)}/{_RUN_PREFIX}{purpose}-{uuid4().hex}"


def delete_scratch_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    """Remove what this run wrote in a `new_folder`. The library removes nothing else, so other paths are refused."""
    for path in paths:
        if (
            not path.startswith(f"{get_scratch_root(spark)}/{_RUN_PREFIX}")
            or "/.." in path
        ):
            raise PermissionError(f"{path} was not made by this run")
        Folder(spark, path).remove()


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return it as read back. Fails if the path exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str = "step") -> DataFrame:
    """Compute `rows` once and cut their lineage.

    A written table survives the loss of executors and, unlike a checkpoint, gives later steps column
    pruning and a measured size to choose joins by.
    """
    return save(rows, _new_table_path(rows.sparkSession, purpose))


def _new_table_path(spark: SparkSession, purpose: str) -> str:
    path = new_scratch_path(spark, purpose)
    if (made := _temporary_tables.get()) is not None:
        made.append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, the tables that `materialize` wrote inside it, and nothing else."""
    made: list[str] = []
    outer = _temporary_tables.set(made)
    try:
        yield
    finally:
        _temporary_tables.reset(outer)
        delete_scratch_paths(spark, made)


def leaves_only_result(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a table run at once and leave nothing on disk but its written result.

    Each step's shuffle files are freed when it ends, and the tables between steps when the result is there.
    """

    @wraps(steps)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = _new_table_path(spark, steps.__name__.strip("_"))
        with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS), temporary_tables(
            spark
        ):
            return save(steps(rows, *args, **kwargs), path)

    return run


def materialize_if_large(table: DataFrame, purpose: str = "step") -> DataFrame:
    """The table with a size that joins can go by: as it is if its inputs are small, otherwise materialized.

    Spark takes an aggregate to be about as large as its input, and would shuffle the other side in vain.
    """
    return table if fits_broadcast(table) else materialize(table, purpose)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for the length of the block. Its lineage stays, so lost parts are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
