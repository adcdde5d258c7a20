"""Deletion of device records in response to their owners' erasure requests."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import FEEDS, SHARED_COLUMNS, Feed
from kerbflow.operators.lookups import lookup_join
from kerbflow.plans.layout import compact, compacted_table
from kerbflow.session import default_settings, run_concurrently
from kerbflow.sinks.outputs import AVAILABLE_NOW, StreamOutput
from kerbflow.sizing import fits_broadcast
from kerbflow.sources.messages import archived_log
from kerbflow.sources.tables import read_erasure_requests, read_history, union_feeds
from kerbflow.storage.manifests import LandedFiles
from kerbflow.storage.scratch import (
    delete_scratch_paths,
    materialize,
    new_scratch_path,
    temporary_tables,
)
from kerbflow.storage.versioned import UNSORTED_WRITE_SETTINGS, VersionedTable
from kerbflow.streaming.landing import land, read_landed


def materialize_erasure_ids(requests: DataFrame) -> DataFrame:
    """Materialize the distinct normalised ids to erase. Pass the result as `requests` to reuse it across stores."""
    if requests.columns == ["_plain_id"]:
        return requests
    return materialize(
        requests.select(_plain_id()).filter(F.col("_plain_id") != "").distinct(),
        "erased-devices",
    )


def erase_from_archive(table: VersionedTable, requests: DataFrame) -> list[str]:
    """Delete all records for the requested `device_id`s, rewriting only the affected date partitions.

    Ids are matched after trimming spaces and lowercasing ASCII letters; blank and null ids never match. Returns
    the superseded folders. They are invisible to readers, but the erasure is incomplete until they are deleted.
    """
    with temporary_tables(table.spark):
        ids = materialize_erasure_ids(requests)
        _erase(table, ids, rebalance=not fits_broadcast(ids))
    return table.unused_folders()


def erase_from_landing(root: str, feed: Feed, requests: DataFrame) -> list[str]:
    """Like `erase_from_archive`, but rewrite a landed feed's files. Landing must be stopped until this returns."""
    files = LandedFiles(
        requests.sparkSession,
        StreamOutput(requests.sparkSession, root, feed.topic).path,
    )
    with temporary_tables(files.spark):
        _erase(files, materialize_erasure_ids(requests))
    return files.unused_files()


def _erase(
    store: VersionedTable | LandedFiles, ids: DataFrame, **write_options: bool
) -> None:
    def join_ids(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(df.select("*", _plain_id()), ids, ["_plain_id"], how).drop(
            "_plain_id"
        )

    store.rewrite(
        lambda df: join_ids(df, "left_semi"),
        lambda df: join_ids(df, "left_anti"),
        **write_options,
    )


def _plain_id() -> Column:
    return F.translate(
        F.trim("device_id"), string.ascii_uppercase, string.ascii_lowercase
    ).alias("_plain_id")


def erase_device_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and land all feeds, erase the requested devices from both stores, and return the remaining records."""
    root = new_scratch_path(spark, "erasure")
    requests = read_erasure_requests(spark, data_dir)
    land(spark, archived_log(data_dir), root, trigger=AVAILABLE_NOW)

    def archive_and_erase(feed: Feed) -> DataFrame:
        compact(
            read_history(spark, data_dir, feed), f"{root}/archive", feed, read_once=True
        )
        archive = compacted_table(spark, f"{root}/archive", feed)
        initial_loads = archive.loads()
        delete_scratch_paths(
            spark,
            erase_from_archive(archive, ids) + erase_from_landing(root, feed, ids),
        )

        is_rewritten = ~F.regexp_extract(
            "_metadata.file_path", r".*/(load=[^/]*)", 1
        ).isin(initial_loads)
        archived = archive.read().select(
            F.lit("archive").alias("store"), "*", is_rewritten.alias("day_rewritten")
        )
        landed = read_landed(spark, root, feed).withColumn("store", F.lit("landing"))
        return archived.unionByName(landed, allowMissingColumns=True)

    # The feeds share one SparkSession, so apply the write settings once for all of them.
    with temporary_tables(spark), default_settings(spark, UNSORTED_WRITE_SETTINGS):
        ids = materialize_erasure_ids(requests)
        remaining = dict(
            zip(
                (feed.name for feed in FEEDS),
                run_concurrently(spark, archive_and_erase, FEEDS),
            )
        )
    return union_feeds(lambda feed: remaining[feed.name]).select(
        "store", "feed", *SHARED_COLUMNS, "day_rewritten"
    )
