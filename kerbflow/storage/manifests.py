"""Read and update the manifests in which Spark's streaming file sink lists each committed batch's files."""

import json
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from kerbflow.storage.files import Folder

_METADATA_DIR = "_spark_metadata"


class LandedFiles:
    """The data files in an unpartitioned Parquet folder written by a streaming file sink."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def last_batch(self) -> int:
        """Return the id of the latest committed batch, or -1 if there is none."""
        return max(map(_parse_batch_id, self._manifests()), default=-1)

    def names(self, max_batch_id: float = float("inf")) -> set[str]:
        return {
            name
            for manifest in self._manifests(max_batch_id)
            for name in self._entries(manifest)[1]
        }

    def read(self, file_names: set[str]) -> DataFrame:
        """Read one or more data files, merging their schemas."""
        return self.spark.read.option("mergeSchema", True).parquet(
            *(f"{self.path}/{name}" for name in file_names)
        )

    def rewrite(
        self,
        row_filter: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the files that contain rows selected by `row_filter`, applying `transform` to all their rows.

        Each manifest switches to the new files atomically, so readers never see duplicates and a rerun completes an
        interrupted rewrite. The stream must be stopped first. Batch ids are preserved, so it can resume afterwards.
        """
        if not (file_names := self.names()):
            return
        matched_df = row_filter(
            self.read(file_names).select("*", "_metadata.file_name")
        )
        matched_files = {
            row.file_name for row in matched_df.select("file_name").distinct().collect()
        }
        for manifest in self._manifests():
            version, entries = self._entries(manifest)
            if affected := matched_files & set(entries):
                retained = [
                    entry for name, entry in entries.items() if name not in affected
                ]
                rewritten = [
                    entries[min(affected)] | entry
                    for entry in self._write(transform(self.read(affected)))
                ]
                self._folder.update_text(
                    f"{_METADATA_DIR}/{manifest}",
                    "\n".join([version, *map(json.dumps, retained + rewritten)]),
                )

    def unused_files(self) -> list[str]:
        """List data files that no manifest references: superseded files and failed or in-progress writes."""
        return [
            f"{self.path}/{name}" for name in sorted(self._data_files() - self.names())
        ]

    def _write(self, df: DataFrame) -> list[dict]:
        existing = self._data_files()
        df.write.mode("append").parquet(self.path)
        return [
            dict(zip(["path", "size"], self._folder.describe(name)))
            for name in self._data_files() - existing
        ]

    def _data_files(self) -> set[str]:
        return {name for name in self._folder.children() if name.endswith(".parquet")}

    def _manifests(self, max_batch_id: float = float("inf")) -> list[str]:
        """List the manifests from the latest compacted one onwards, since it includes all earlier entries."""
        manifests = [
            name
            for name in self._folder.children(_METADATA_DIR)
            if name[0].isdigit() and _parse_batch_id(name) <= max_batch_id
        ]
        min_batch_id = max(
            (_parse_batch_id(name) for name in manifests if name.endswith(".compact")),
            default=0,
        )
        return [name for name in manifests if _parse_batch_id(name) >= min_batch_id]

    def _entries(self, manifest: str) -> tuple[str, dict[str, dict]]:
        version, *lines = self._folder.read_text(
            f"{_METADATA_DIR}/{manifest}"
        ).splitlines()
        return version, {
            unquote(entry["path"].rpartition("/")[2]): entry
            for entry in map(json.loads, lines)
        }


def _parse_batch_id(manifest: str) -> int:
    return int(manifest.removesuffix(".compact"))
