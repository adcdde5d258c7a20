"""Tests for versioned tables, scratch storage, and the batch jobs that rewrite stored tables."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kerbflow.feeds import TRAFFIC, VEHICLE, WEATHER
from kerbflow.plans.curation import deduplicate, upsert_messages, offload
from kerbflow.plans.fleet import DailyRollup
from kerbflow.plans.layout import (
    RowCountMismatch,
    backfill,
    backfilled_table,
    compact,
    compact_by_event_date,
    compacted_table,
)
from kerbflow.sources.tables import read_history
from kerbflow.storage import versioned
from kerbflow.storage.files import Folder
from kerbflow.storage.scratch import (
    delete_scratch_paths,
    leaves_only_result,
    materialize,
    new_scratch_path,
    get_scratch_root,
)
from kerbflow.storage.versioned import VersionedTable
from tests.support import assert_same_rows, at, query_rows, records, collect_rows

MINUTES_PER_DAY = 24 * 60


def parts(spark, *rows):
    return spark.createDataFrame(list(rows), "number int, part string")


def test_replace_partitions_overwrites_only_matching_partitions(spark, root):
    table = VersionedTable(spark, root, "part")
    table.append(parts(spark, (1, "a"), (2, "b/c"), (3, None)))
    table.append(parts(spark, (4, "a"), (5, "b/c")))
    table.replace_partitions(parts(spark, (6, "a"), (7, None)))
    assert_same_rows(
        VersionedTable(spark, root).read(),
        [(2, "b/c"), (5, "b/c"), (6, "a"), (7, None)],
    )


def test_reads_are_snapshot_isolated_and_ignore_failed_writes(spark, root):
    table = VersionedTable(spark, root)
    table.replace(parts(spark, (1, "old")))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.replace(
            parts(spark, (1, "half"), (0, "written")).withColumn(
                "number", 1 % F.col("number")
            )
        )
    assert collect_rows(table.read()) == [(1, "old")]

    table.replace(parts(spark, (2, "new")))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [(1, "old")],
        [(2, "new")],
    )
    assert [
        folder in snapshot_df.inputFiles()[0] for folder in table.unused_folders()
    ].count(True) == 1


def test_reader_resolves_latest_version_and_batch_id(spark, root):
    writer = VersionedTable(spark, root)
    for batch_id in range(7):
        writer.replace(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        reader = VersionedTable(spark, root)
        assert reader.has_batch(batch_id) and not reader.has_batch(batch_id + 1)
    writer.replace(writer.read())
    assert reader.has_batch(6) and collect_rows(reader.read()) == [(6,)]


def test_appends_are_compacted_without_data_loss(spark, root, monkeypatch):
    monkeypatch.setattr(versioned, "LOADS_PER_MERGE", 3)
    rows = [(number, ["a", None][number % 2]) for number in range(13)]
    for batch_id, row in enumerate(rows):
        VersionedTable(spark, root, "part").append(parts(spark, row), batch_id)
    stored_df = VersionedTable(spark, root).read()
    assert_same_rows(stored_df, rows)
    # The 13 appends are compacted into three directories holding 9, 3 and 1 appends.
    assert len({path.split("/")[-3] for path in stored_df.inputFiles()}) == 3


def test_concurrent_writer_cannot_overwrite_commit(spark, root):
    def commit_concurrently(_):
        VersionedTable(spark, root).replace(parts(spark, (2, "other")))

    with pytest.raises(FileExistsError):
        VersionedTable(spark, root).replace(
            parts(spark, (1, "mine")), check=commit_concurrently
        )
    assert collect_rows(VersionedTable(spark, root).read()) == [(2, "other")]


def test_materialize_writes_under_scratch_root(spark):
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_spark)


def test_backfill_rerun_overwrites_only_requested_broker_day(spark, broker, root):
    broker.send(VEHICLE.topic, {"id": "monday"}, received=at(12 * 60, micros=-1))
    broker.send(VEHICLE.topic, {"id": "tuesday"}, received=at(12 * 60))
    table = backfilled_table(spark, root, VEHICLE)
    backfill(
        broker.source.read(spark), root, date(2025, 3, 10), date(2025, 3, 11), [VEHICLE]
    )
    files_before = set(table.read().inputFiles())

    broker.send(VEHICLE.topic, {"id": "found later"})
    backfill(
        broker.source.read(spark), root, date(2025, 3, 10), date(2025, 3, 10), [VEHICLE]
    )
    stored_df = table.read().select("id", F.day("broker_day"))
    assert_same_rows(stored_df, [("monday", 10), ("found later", 10), ("tuesday", 11)])
    assert [
        "2025-03-11" in path for path in files_before & set(table.read().inputFiles())
    ] == [True]


def test_compaction_preserves_rows_and_is_idempotent(spark, awkward, root):
    landed_df = read_history(spark, awkward, VEHICLE).repartition(16)
    for _ in range(2):
        compact(landed_df, root, VEHICLE)
    compacted_df = compacted_table(spark, root, VEHICLE).read()
    assert_same_rows(compacted_df.drop("event_date"), landed_df)
    assert (
        len(compacted_df.inputFiles())
        == compacted_df.select("event_date").distinct().count()
    )


def test_compaction_does_not_commit_on_row_count_mismatch(spark, root):
    landed_df = records(spark, VEHICLE, [{"id": "a"}])
    landed_df.count = lambda: 2
    with pytest.raises(RowCountMismatch):
        compact(landed_df, root, VEHICLE)
    assert not compacted_table(spark, root, VEHICLE).exists()


def test_compacted_table_is_readable_as_plain_parquet_after_cleanup(spark):
    root = new_scratch_path(spark, "compacted")
    df = records(spark, VEHICLE, [{"id": "a", "timestamp": at()}, {}])
    for _ in range(2):
        compact(df, root, VEHICLE)
    table = compacted_table(spark, root, VEHICLE)
    delete_scratch_paths(spark, table.unused_folders())
    assert_same_rows(spark.read.parquet(table.path).select(*VEHICLE.columns), df)


def test_cleanup_deletes_only_scratch_tables_from_current_run(spark, tmp_path):
    input_df = materialize(spark.range(3))
    intermediate_files = []

    @leaves_only_result
    def duplicate_rows(df):
        intermediate_df = materialize(df.union(df))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert (duplicate_rows(input_df).count(), input_df.count()) == (6, 3)
    assert intermediate_files and not any(
        Folder(spark, path).exists() for path in intermediate_files
    )
    for protected_path in (
        str(tmp_path),
        get_scratch_root(spark),
        f"{new_scratch_path(spark, 'own')}/..",
    ):
        with pytest.raises(PermissionError):
            delete_scratch_paths(spark, [protected_path])


def test_compaction_reports_stats_per_feed_and_event_date(spark, awkward):
    expected_sql = """-- uses: history
        SELECT feed, timestamp::DATE, count(*), count(DISTINCT id), count(DISTINCT device_id),
            min(timestamp), max(timestamp), 1
        FROM history GROUP BY 1, 2"""
    assert_same_rows(
        compact_by_event_date(spark, awkward), query_rows(expected_sql, awkward)
    )


def test_rollup_load_rewrites_only_affected_dates_and_is_idempotent(spark, root):
    def make_readings(*pairs):
        rows = [
            {"device_id": "d", "timestamp": at(minutes), "speed": speed}
            for minutes, speed in pairs
        ]
        return records(spark, VEHICLE, rows)

    rollup = DailyRollup(spark, root)
    rollup.load(make_readings((0, 10.0), (MINUTES_PER_DAY, 20.0)))
    first_files = set(rollup.summary.read().inputFiles())
    incremental_df = make_readings((0, 10.0), (MINUTES_PER_DAY + 1, 40.0))
    rollup.load(incremental_df)
    second_files = set(rollup.summary.read().inputFiles())
    rollup.load(incremental_df)

    assert ["2025-03-10" in path for path in first_files & second_files] == [True]
    assert set(rollup.summary.read().inputFiles()) == second_files
    assert_same_rows(
        rollup.summary.read(),
        [
            ("d", date(2025, 3, 10), 1, 10.0, 10.0, False),
            ("d", date(2025, 3, 11), 2, 30.0, 40.0, True),
        ],
    )


def test_rollup_load_recovers_from_partial_failure(spark, root):
    def make_reading(minutes, speed):
        return records(
            spark,
            VEHICLE,
            [{"device_id": "d", "timestamp": at(minutes), "speed": speed}],
        )

    failing_rollup = DailyRollup(spark, root)
    failing_rollup.load(make_reading(0, 10.0))
    failing_rollup.summary.replace_partitions = Mock(side_effect=OSError)
    with pytest.raises(OSError):
        failing_rollup.load(make_reading(1, 30.0))

    rollup = DailyRollup(spark, root)
    rollup.load(make_reading(1, 30.0))
    assert collect_rows(rollup.summary.read()) == [
        ("d", date(2025, 3, 10), 2, 20.0, 30.0, True)
    ]


def test_upsert_messages_is_idempotent(spark, broker, root):
    table = VersionedTable(spark, root)
    table.replace(
        records(
            spark,
            WEATHER,
            [{"id": "a", "humidity": 1}, {"id": "a", "humidity": 2}, {}, {}],
        )
    )
    broker.send(
        WEATHER.topic,
        {"id": "a", "humidity": 3},
        {"id": "a"},
        {"id": "b", "humidity": 4},
        {"humidity": 5},
    )
    for _ in range(2):
        upsert_messages(table, broker.source.read(spark), WEATHER)
        assert_same_rows(
            table.read().select("id", "humidity"),
            [("a", None), ("b", 4), (None, None), (None, None)],
        )


def test_deduplicate_quarantines_records_with_null_id(spark, root):
    deduplicate(
        records(spark, VEHICLE, [{"id": ""}, {"speed": 1.0}, {"speed": 1.0}]), root
    )
    assert collect_rows(spark.read.parquet(f"{root}/without_id").select("speed")) == [
        (1.0,),
        (1.0,),
    ]


def test_offloaded_snapshots_can_be_restored_by_hash(spark, awkward, root):
    traffic_df = read_history(spark, awkward, TRAFFIC)
    restored_df = offload(traffic_df, root).join(
        spark.read.parquet(f"{root}/snapshots"), "snapshot_hash"
    )
    assert_same_rows(
        restored_df.select(*traffic_df.columns), traffic_df.filter("snapshot <> ''")
    )
