"""Tests for device erasure from archived and landed feeds, and for landed feed reconciliation. Payloads are synthetic."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter, Observation

from kerbflow.feeds import VEHICLE
from kerbflow.plans import erasure
from kerbflow.plans.erasure import (
    erase_device_records,
    erase_from_archive,
    erase_from_landing,
    materialize_erasure_ids,
)
from kerbflow.plans.layout import RowCountMismatch, compact, compacted_table
from kerbflow.session import default_settings
from kerbflow.sinks.outputs import AVAILABLE_NOW
from kerbflow.sources.messages import LogSource
from kerbflow.sources.tables import read_history
from kerbflow.storage.files import Folder
from kerbflow.storage.manifests import LandedFiles
from kerbflow.storage.scratch import materialize, get_scratch_root
from kerbflow.storage.versioned import VersionedTable
from kerbflow.streaming.landing import land, read_landed
from kerbflow.streaming.reconciliation import reconcile
from tests.support import NAN, assert_same_rows, at, records

MINUTES_PER_DAY = 24 * 60


def make_erasure_requests(spark, *device_ids):
    return records(spark, VEHICLE, [{"device_id": device} for device in device_ids])


def test_archive_erasure_rewrites_only_affected_partitions_and_returns_old_paths(
    spark, tmp_path, as_if_large
):
    root = str(tmp_path / "load=a b%")
    retained = [("other", at()), (None, at()), ("", at(MINUTES_PER_DAY))]
    erased = [("gone", at())] * 20 + [
        (" GONE", at(2 * MINUTES_PER_DAY)),
        ("gone", None),
    ]
    landed_df = records(
        spark,
        VEHICLE,
        [
            {"device_id": device, "timestamp": time}
            for device, time in retained + erased
        ],
    )
    compact(landed_df, root, VEHICLE)
    table = compacted_table(spark, root, VEHICLE)
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        old_folders = erase_from_archive(
            table, make_erasure_requests(spark, "gone", "Gone ", " ", None)
        )

    assert_same_rows(table.read().select("device_id", "timestamp"), retained)
    assert [
        "2025-03-11" in path for path in files_before & set(table.read().inputFiles())
    ] == [True]
    superseded_df = spark.read.option("basePath", table.path).parquet(*old_folders)
    assert superseded_df.filter("device_id ILIKE '%gone'").count() == len(erased)


def test_interrupted_erasure_completes_on_retry_and_landing_resumes(
    spark, broker, root, monkeypatch
):
    rate_limited_source = LogSource(broker.source.path, {"maxFilesPerTrigger": "1"})

    def land_batches(*batches):
        for devices in batches:
            broker.send(VEHICLE.topic, *({"device_id": device} for device in devices))
        with default_settings(
            spark, {"spark.sql.streaming.fileSink.log.compactInterval": "2"}
        ):
            land(spark, rate_limited_source, root, [VEHICLE], trigger=AVAILABLE_NOW)

    land_batches(["a", "gone"], ["b"], ["gone"])
    files_before = set(read_landed(spark, root, VEHICLE).inputFiles())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "update_text", Mock(side_effect=OSError))
        erase_from_landing(root, VEHICLE, make_erasure_requests(spark, "gone"))
    for path in erase_from_landing(root, VEHICLE, make_erasure_requests(spark, "gone")):
        Path(path).unlink()
    assert len(files_before & set(read_landed(spark, root, VEHICLE).inputFiles())) == 1

    land_batches(["c"])
    for landed_df in (
        read_landed(spark, root, VEHICLE),
        spark.read.parquet(f"{root}/data/{VEHICLE.topic}/*.parquet"),
    ):
        assert_same_rows(landed_df.select("device_id"), [("a",), ("b",), ("c",)])


def test_erasure_job_leaves_no_orphan_files(spark, awkward):
    input_files = {
        Path(path.removeprefix("file:"))
        for path in erase_device_records(spark, awkward).inputFiles()
    }
    root = next(
        folder for folder in min(input_files).parents if "-erasure-" in folder.name
    )
    assert set(root.rglob("*.parquet")) == input_files


def test_erasure_job_reads_requests_and_each_history_once(spark, awkward, monkeypatch):
    def read_history_forbidding_count(*args):
        history_df = read_history(*args)
        history_df.count = Mock(side_effect=AssertionError)
        return history_df

    scratch = Folder(spark, get_scratch_root(spark))
    materialize_spy = Mock(wraps=materialize)
    entries_before = set(scratch.children())
    monkeypatch.setattr(erasure, "materialize", materialize_spy)
    monkeypatch.setattr(erasure, "read_history", read_history_forbidding_count)
    erase_device_records(spark, awkward)
    assert materialize_spy.call_count == 1
    assert not [
        name
        for name in set(scratch.children()) - entries_before
        if "erased-devices" in name
    ]


@pytest.mark.parametrize(
    "stays",
    [[], [("other", at()), ("other", at()), (None, at()), (" ", None), (None, None)]],
)
def test_erasure_with_materialized_ids_preserves_null_blank_and_duplicate_records(
    spark, root, stays
):
    input_rows = stays + [("Gone", time) for _, time in stays]
    landed_df = records(
        spark,
        VEHICLE,
        [{"device_id": device, "timestamp": time} for device, time in input_rows],
    )
    compact(landed_df, root, VEHICLE, read_once=True)
    table = compacted_table(spark, root, VEHICLE)
    erase_from_archive(
        table,
        materialize_erasure_ids(
            make_erasure_requests(spark, "gone", "gone", " GONE ", "", " ", None)
        ),
    )
    assert_same_rows(table.read().select("device_id", "timestamp"), stays)


@pytest.mark.parametrize("surviving", [0, 1])
def test_single_pass_compaction_does_not_publish_when_rows_are_lost(
    spark, root, monkeypatch, surviving
):
    original_scan = VersionedTable._scan
    monkeypatch.setattr(
        VersionedTable, "_scan", lambda *args: original_scan(*args).limit(surviving)
    )
    with pytest.raises(RowCountMismatch):
        compact(
            records(spark, VEHICLE, [{"id": "a"}, {"id": "b"}]),
            root,
            VEHICLE,
            read_once=True,
        )
    assert not compacted_table(spark, root, VEHICLE).exists()


def test_compaction_tolerates_rows_double_counted_by_task_retry(
    spark, root, monkeypatch
):
    monkeypatch.setattr(Observation, "get", {"rows": 2})
    compact(records(spark, VEHICLE, [{"id": "a"}]), root, VEHICLE, read_once=True)
    assert compacted_table(spark, root, VEHICLE).read().count() == 1


@pytest.mark.parametrize("broadcast_limit, shuffled", [("10m", False), ("-1", True)])
def test_partition_rewrite_shuffles_only_when_ids_cannot_be_broadcast(
    spark, root, monkeypatch, broadcast_limit, shuffled
):
    retained = [
        (device, time)
        for device in ["a", "a", "b", "c", "", None]
        for time in (at(), at(MINUTES_PER_DAY), None)
    ]
    input_rows = retained + [
        ("gone", time)
        for time in (at(), at(MINUTES_PER_DAY), at(2 * MINUTES_PER_DAY), None)
    ]
    landed_df = records(
        spark,
        VEHICLE,
        [{"device_id": device, "timestamp": time} for device, time in input_rows],
    )
    compact(landed_df, root, VEHICLE)
    table = compacted_table(spark, root, VEHICLE)
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        erase_from_archive(table, make_erasure_requests(spark, "gone"))
    assert ("Exchange hashpartitioning(event_date" in plans[-1]) == shuffled
    assert_same_rows(table.read().select("device_id", "timestamp"), retained)
    assert len(table.read().inputFiles()) == 3


def test_rewrite_searches_all_landed_batches_in_one_pass(spark, broker, root):
    for device in ["gone", "a", None, "gone"]:
        broker.send(VEHICLE.topic, {"device_id": device})
    land(
        spark,
        LogSource(broker.source.path, {"maxFilesPerTrigger": "1"}),
        root,
        [VEHICLE],
        trigger=AVAILABLE_NOW,
    )
    search_spy = Mock(side_effect=lambda df: df.filter("device_id = 'gone'"))
    files = LandedFiles(spark, f"{root}/data/{VEHICLE.topic}")
    files.rewrite(search_spy, lambda df: df.filter("device_id IS DISTINCT FROM 'gone'"))
    assert search_spy.call_count == 1
    assert_same_rows(
        read_landed(spark, root, VEHICLE).select("device_id"), [("a",), (None,)]
    )


def test_reconciliation_reports_only_mismatches(spark, broker, root):
    broker.send(
        VEHICLE.topic,
        {"id": "a", "speed": NAN},
        {"id": "a", "speed": NAN},
        None,
        {"id": "b"},
    )
    land(spark, broker.source, root, [VEHICLE], trigger=AVAILABLE_NOW)
    assert reconcile(
        broker.source.read(spark), root, f"{root}/none", [VEHICLE]
    ).isEmpty()

    broker.send(VEHICLE.topic, {"id": "a", "speed": 1}, b"broken")
    mismatches_df = reconcile(
        broker.source.read(spark).filter("offset_no <> 3"),
        root,
        f"{root}/some",
        [VEHICLE],
    )
    expected = [("a", 1.0, 1, 0), (None, None, 2, 1), ("b", None, 0, 1)]
    assert_same_rows(mismatches_df.select("id", "speed", "in_log", "landed"), expected)
