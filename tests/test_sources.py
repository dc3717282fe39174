"""Test CSV files, lake tables, merged tables and scratch storage."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from aerolake.session import settings
from aerolake.sources.lake import Lake
from aerolake.sources.merging import RETAINED_VERSIONS, MergedTable, Partitioning
from aerolake.sources.scratch import (
    SHARED_FOLDER_SETTING,
    Workspace,
    materialize,
    scratch_path,
)
from aerolake.sources.storage import Storage
from tests.support import reopen_in_new_session, collect_sorted_rows


def pairs(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS t(key, value)"
    )


def test_partition_overwrite_preserves_files_in_other_partitions(spark, lake):
    table = lake.silver("numbers")
    table.replace_partitions(pairs(spark, (1, 10), (2, 20)), "key")
    untouched_files = {path for path in table.read().inputFiles() if "key=1" in path}
    table.replace_partitions(pairs(spark, (2, 21), (3, 30)), "key")
    assert untouched_files and untouched_files < set(table.read().inputFiles())
    for session_lake in (lake, reopen_in_new_session(lake)):
        assert collect_sorted_rows(
            session_lake.silver("numbers").read(), "key", "value"
        ) == [(1, 10), (2, 21), (3, 30)]


def test_failed_overwrite_preserves_existing_rows(spark, lake):
    table = lake.gold("numbers")
    for value in (10, 11, 12):
        table.overwrite(pairs(spark, (1, value)))
        with pytest.raises(Exception, match="stopped"):
            table.overwrite(
                spark.range(1).selectExpr("int(raise_error('stopped')) AS key")
            )
        for session_lake in (lake, reopen_in_new_session(lake)):
            assert collect_sorted_rows(session_lake.gold("numbers").read()) == [
                (1, value)
            ]
    assert len(lake.storage.entries(table.path)) == 2


def test_table_name_conflict_between_lakes_raises(spark, lake):
    lake.gold("numbers").overwrite(pairs(spark, (1, 10)))
    conflicting_table = Lake(spark, scratch_path(spark, "other"), lake.prefix).gold(
        "numbers"
    )
    with pytest.raises(FileExistsError, match="is taken"):
        conflicting_table.read()
    with pytest.raises(FileExistsError, match="is taken"):
        conflicting_table.overwrite(pairs(spark, (2, 20)))


def test_staged_files_are_copied_when_they_cannot_be_moved(spark, lake, monkeypatch):
    monkeypatch.setattr(Storage, "holds", lambda _storage, _path: False)
    with Workspace(spark, "staging") as workspace:
        staged = workspace.store(pairs(spark, (1, 10)))
        lake.gold("numbers").take_over(workspace.path_of(staged), dict(staged.dtypes))
    assert collect_sorted_rows(lake.gold("numbers").read()) == [(1, 10)]


def test_append_batch_matches_columns_by_name_and_is_idempotent(spark, lake):
    lake.bronze("numbers").overwrite(pairs(spark, (1, 10)))
    batch = spark.sql("SELECT 'new' AS note, 2 AS key")
    assert lake.bronze("numbers").append_batch(batch, "a/1")
    table = reopen_in_new_session(lake).bronze("numbers")
    assert not table.append_batch(batch, "a/1")
    assert collect_sorted_rows(table.read(), "key", "value", "note") == [
        (1, 10, None),
        (2, None, "new"),
    ]
    with pytest.raises(TypeError, match="another type"):
        table.append_batch(spark.sql("SELECT 'text' AS key"), "b")


def test_interrupted_append_completes_on_retry(spark, lake, monkeypatch):
    table = lake.bronze("numbers")
    batch = spark.range(0, 9, numPartitions=3)
    original_move = Storage.move

    def move_then_interrupt(storage, source, target):
        original_move(storage, source, target)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Storage, "move", move_then_interrupt)
        table.append_batch(batch, "1")
    table.append_batch(batch, "1")
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(batch)


def add_up(rows):
    return (
        rows.groupBy("key").sum("value").selectExpr("key", "int(`sum(value)`) AS value")
    )


@pytest.mark.parametrize(
    "partitioning", [None, Partitioning("tens", "int(key div 10)")]
)
def test_merge_is_idempotent_and_atomic(spark, lake, partitioning):
    merged = MergedTable(lake.silver("sums"), add_up, partitioning)
    assert merged.merge(pairs(spark, (1, 1), (11, 1)), "first")
    failing_batch = spark.range(1).selectExpr(
        "1 AS key", "int(raise_error('stopped')) AS value"
    )
    with pytest.raises(Exception, match="stopped"):
        merged.merge(failing_batch, "second")

    resumed = MergedTable(
        reopen_in_new_session(lake).silver("sums"), add_up, partitioning
    )
    assert resumed.merge(pairs(spark, (11, 5), (21, 1)), "second")
    assert resumed.merge(pairs(spark, (1, 1)).limit(0), "empty")
    assert not resumed.merge(pairs(spark, (1, 1), (11, 1)), "first")
    for table in (resumed.table, reopen_in_new_session(lake).silver("sums")):
        assert collect_sorted_rows(table.read(), "key", "value") == [
            (1, 1),
            (11, 6),
            (21, 1),
        ]


def test_merge_rewrites_only_affected_partitions(spark, lake):
    merged = MergedTable(
        lake.silver("sums"), add_up, Partitioning("tens", "int(key div 10)")
    )
    merged.merge(pairs(spark, (1, 1), (11, 1)), "first")
    merged.merge(pairs(spark, (12, 1)), "second")
    partition_dirs = {
        tuple(path.split("/")[-3:-1]) for path in merged.table.read().inputFiles()
    }
    assert partition_dirs == {("version=0", "tens=0"), ("version=1", "tens=1")}


@pytest.mark.parametrize(
    "partitioning", [None, Partitioning("tens", "int(key div 10)")]
)
def test_merge_enforces_version_retention(spark, lake, partitioning):
    for batch_id in range(RETAINED_VERSIONS + 3):
        merged = MergedTable(lake.silver("sums"), add_up, partitioning)
        merged.merge(pairs(spark, (1, 1)), str(batch_id))
    assert collect_sorted_rows(merged.table.read(), "value") == [
        (RETAINED_VERSIONS + 3,)
    ]
    files = Path(merged.table.path.removeprefix("file:")).rglob("*.parquet")
    assert len(list(files)) == RETAINED_VERSIONS


def test_table_is_readable_during_reregistration(spark, lake):
    merged = MergedTable(lake.silver("sums"), add_up)
    batch = pairs(spark, (1, 1))
    merged.merge(batch, "only")
    with ThreadPoolExecutor(1) as pool:
        replays = pool.submit(lambda: [merged.merge(batch, "only") for _ in range(40)])
        while not replays.done():
            assert lake.silver("sums").read().inputFiles()
        assert not any(replays.result())


def test_sql_resolves_tables_from_previous_session(spark, lake):
    lake.gold("numbers").overwrite(pairs(spark, (1, 10)))
    reopened_lake = reopen_in_new_session(lake)
    assert collect_sorted_rows(
        reopened_lake.sql(f"SELECT value FROM {reopened_lake.prefix}_gold.numbers")
    ) == [(10,)]
    with pytest.raises(FileNotFoundError, match="has not been built"):
        reopened_lake.gold("other").read()


def test_managed_table_with_same_name_is_not_replaced(spark, lake):
    lake.gold("ours").overwrite(pairs(spark, (1, 10)))
    pairs(spark, (2, 20)).write.saveAsTable(lake.gold("theirs").name)
    with pytest.raises(FileExistsError):
        lake.gold("theirs").attach(lake.gold("ours").folder)
    with pytest.raises(FileExistsError):
        lake.gold("theirs").overwrite(pairs(spark, (3, 30)))
    assert collect_sorted_rows(spark.table(lake.gold("theirs").name)) == [(2, 20)]


def test_scratch_files_are_written_to_shared_folder(spark):
    materialized = materialize(spark.range(3), "numbers")
    assert collect_sorted_rows(materialized) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path
        for path in materialized.inputFiles()
    )


def test_workspace_collects_metrics_and_deletes_only_its_own_files(spark):
    source_df = materialize(spark.range(3), "numbers")
    with Workspace(spark, "numbers") as workspace:
        stored_df, metrics = workspace.store_measured(source_df, total="sum(id)")
        _, empty_metrics = workspace.store_measured(
            source_df.filter("id < 0").distinct(), rows="count(*)"
        )
        path = workspace.path_of(stored_df)
        assert (metrics, empty_metrics, stored_df.count()) == (
            {"total": 3},
            {"rows": 0},
            3,
        )
    assert not Storage(spark, path).exists(path)
    assert source_df.count() == 3


def test_scratch_path_raises_on_cluster_without_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(
        "aerolake.sources.scratch.SHARED_FOLDER_SETTING", "spark.not.set"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        scratch_path(spark, "anything")


def test_settings_are_restored_on_exit(spark):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.some.setting": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.some.setting", None) is None
