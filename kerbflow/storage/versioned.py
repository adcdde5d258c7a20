"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones are fully written. Instead, each
change here writes new files under `load=<id>/`, then a small commit file that lists the active folders.
Readers use the latest commit, so they see either the old or the new version, never a partial write.
Nothing is deleted; `unused_folders` lists what a retention job may remove. Each table supports a single writer.
"""

import json
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.session import default_settings
from kerbflow.storage.files import Folder

# Appended loads are compacted once a generation has this many. Loads in the final generation aren't compacted.
LOADS_PER_MERGE = 16
_MAX_GENERATION = 2

# Keep one writer open per partition to avoid sorting each task's rows. By default a task reads at most this many files.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    batch_id: int = -1
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)


def _commit_name(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _parse_load_dir(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_dir(folder: str) -> str:
    return folder.partition("/")[2]


def _load_prefix(generation: int) -> str:
    return f"load=g{generation}-"


class VersionedTable:
    """A versioned table at `path`, optionally partitioned by one column.

    A commit can record the id of the micro-batch that produced it, so a restarted stream can use
    `has_batch` to skip batches that are already committed.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_column: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.partition_column = partition_column
        self._folder = Folder(spark, path)
        self._known = _Commit()

    def exists(self) -> bool:
        return self._latest().version > 0

    def last_batch(self) -> int:
        """Return the id of the latest committed batch, or -1 if there is none."""
        return self._latest().batch_id

    def has_batch(self, batch_id: int) -> bool:
        return batch_id <= self.last_batch()

    def read(self) -> DataFrame:
        """Read a snapshot of the latest version. Later commits don't affect the returned DataFrame."""
        commit = self._latest()
        if commit.schema is None:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return self._scan(commit.folders, StructType.fromJson(commit.schema))

    def read_or_empty(self, schema: StructType) -> DataFrame:
        return self.read() if self.exists() else self._scan([], schema)

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        superseding: str | None = None,
    ) -> None:
        """Append `rows`, dropping the existing rows of the `superseding` partition if one is given.

        Recent loads are periodically compacted with the new rows, so a long-running stream leaves few folders.
        """
        base, generation, to_compact = self._latest(), 0, []
        superseded_partition = superseding and f"{self.partition_column}={superseding}"
        folders = [
            folder
            for folder in base.folders
            if _parse_partition_dir(folder) != superseded_partition
        ]
        while generation < _MAX_GENERATION:
            generation_folders = [
                folder
                for folder in folders
                if folder.startswith(_load_prefix(generation))
            ]
            if len(set(map(_parse_load_dir, generation_folders))) + 1 < LOADS_PER_MERGE:
                break
            generation, to_compact = generation + 1, to_compact + generation_folders
        if to_compact:
            rows = rows.unionByName(self._scan(to_compact, rows.schema))
        retained = [folder for folder in folders if folder not in to_compact]
        self._commit(
            base, rows.schema, retained + self._write(rows, generation), batch_id
        )

    def replace(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table with `rows`. `check` validates the written data and may raise to abort the commit."""
        base = self._latest()
        new_folders = self._write(rows)
        if check:
            check(self._scan(new_folders, rows.schema))
        self._commit(base, rows.schema, new_folders, batch_id)

    def replace_partitions(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the partitions present in `rows`, leaving the files of all other partitions untouched."""
        base = self._latest()
        new_folders = self._write(rows)
        replaced_partitions = {_parse_partition_dir(folder) for folder in new_folders}
        retained = [
            folder
            for folder in base.folders
            if _parse_partition_dir(folder) not in replaced_partitions
        ]
        self._commit(base, rows.schema, retained + new_folders, batch_id)

    def rewrite(
        self,
        row_filter: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> None:
        """Atomically rewrite only the folders that contain rows selected by `row_filter`.

        `transform` is applied to all rows in those folders. If it doesn't shuffle, it preserves the partitioning
        of the input files and needs no `rebalance`.
        """
        base = self._latest()
        schema = self.read().schema
        if not base.folders:
            return
        folder_col = F.regexp_extract("_metadata.file_path", r".*/(load=.*)/", 1).alias(
            "_folder"
        )
        snapshot_df = self._files(base.folders, schema).select("*", folder_col)
        affected = [
            unquote(row._folder)
            for row in row_filter(snapshot_df).select("_folder").distinct().collect()
        ]
        if affected:
            retained = [folder for folder in base.folders if folder not in affected]
            new_folders = self._write(
                transform(self._scan(affected, schema)), rebalance=rebalance
            )
            self._commit(base, schema, retained + new_folders, None)

    def loads(self) -> list[str]:
        """List the names of the loads that the latest version references."""
        return sorted(set(map(_parse_load_dir, self._latest().folders)))

    def unused_folders(self) -> list[str]:
        """List load and partition folders not in the latest version: superseded, failed or in-progress writes."""
        in_use = set(self._latest().folders)
        live_loads = set(self.loads())
        all_loads = {
            name for name in self._folder.children() if name.startswith("load=")
        }
        partitions = {
            f"{load}/{name}"
            for load in live_loads
            for name in self._folder.children(load)
            if "=" in name
        }
        return [
            f"{self.path}/{name}"
            for name in sorted((all_loads - live_loads) | (partitions - in_use))
        ]

    def _latest(self) -> _Commit:
        """Return the latest commit. Versions are consecutive, so exponential search avoids listing the commit log."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_commit_name(version))

        cached_version, step = self._known.version, 1
        while not is_missing(cached_version + step):
            step *= 2
        if step > 1:
            version = (
                bisect_left(
                    range(cached_version + step),
                    True,
                    lo=cached_version + step // 2 + 1,
                    key=is_missing,
                )
                - 1
            )
            self._known = _Commit(
                **json.loads(self._folder.read_text(_commit_name(version)))
            )
        return self._known

    def _write(
        self, rows: DataFrame, generation: int = _MAX_GENERATION, rebalance: bool = True
    ) -> list[str]:
        load_dir = _load_prefix(generation) + uuid4().hex
        if self.partition_column is None:
            rows.write.parquet(f"{self.path}/{load_dir}")
            return [load_dir]
        # Rebalancing coalesces small partitions and splits skewed ones, producing fewer, well-sized files.
        output_df = rows.hint("rebalance", self.partition_column) if rebalance else rows
        with default_settings(self.spark, {} if rebalance else UNSORTED_WRITE_SETTINGS):
            output_df.write.partitionBy(self.partition_column).parquet(
                f"{self.path}/{load_dir}"
            )
        prefix = f"{self.partition_column}="
        return [
            f"{load_dir}/{name}"
            for name in self._folder.children(load_dir)
            if name.startswith(prefix)
        ]

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.read.schema(schema).parquet().limit(0)
        return self._files(folders, schema).select(*schema.fieldNames())

    def _files(self, folders: list[str], schema: StructType) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _commit(
        self,
        base: _Commit,
        schema: StructType,
        folders: list[str],
        batch_id: int | None,
    ) -> None:
        last_batch_id = base.batch_id if batch_id is None else batch_id
        commit = _Commit(base.version + 1, last_batch_id, schema.jsonValue(), folders)
        self._folder.create_text(
            _commit_name(commit.version), json.dumps(asdict(commit))
        )
        self._known = commit
