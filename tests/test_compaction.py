"""Tests that table compaction preserves rows and does not affect concurrent readers or writers."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from bulkframe import TargetTable, Workspace
from bulkframe.plans import expected_sql
from bulkframe.sources.target_table import commit_both
from bulkframe.streaming import jobs
from tests.helpers import assert_matches_sql, rows_of


@pytest.fixture
def table(spark, tmp_path) -> TargetTable:
    """Return a table with IDs 0 to 11, written in three appends."""
    computed = {"drawn": F.expr("uuid()")}
    table = TargetTable(
        spark, str(tmp_path), "id bigint, drawn string", computed=computed
    )
    for start in (0, 4, 8):
        table.append(spark.range(start, start + 4, numPartitions=2), label=str(start))
    return table


def inject_before_commit(monkeypatch, table: TargetTable, action) -> None:
    """Simulate a concurrent writer running ``action`` before the next commit to ``table``."""

    def commit_after_action(*writes, **options):
        monkeypatch.undo()
        action(TargetTable(table.spark, table.path, table.columns))
        return table.commit(*writes, **options)

    monkeypatch.setattr(table, "commit", commit_after_action)


def test_compaction_preserves_rows_labels_and_open_readers(spark, table):
    snapshot_df = table.read()
    version = table.version()
    history = table.commits()
    assert TargetTable(spark, table.path, "id bigint").compact() == 2
    assert (len(snapshot_df.inputFiles()), len(table.read().inputFiles())) == (6, 3)
    table.append(spark.range(4), label="0")
    assert rows_of(table.read()) == rows_of(snapshot_df)
    assert table.read_since(version).isEmpty()
    assert table.commits() == history
    assert table.retired_paths() == [
        *table.paths_of(history[0]),
        *table.paths_of(history[1]),
    ]
    assert table.compact() == 0


def test_compaction_respects_folder_count_and_size_thresholds(table):
    assert (table.compact(min_folders=3), table.compact(small_bytes=100)) == (0, 0)
    assert table.version() == 3


def test_compaction_runs_per_schema_and_skips_unfragmented_schemas(spark, tmp_path):
    table = TargetTable(spark, str(tmp_path), "id bigint", per_schema=True)
    for n, schemas in enumerate([["a/b", "A/b", "idle"], ["a/b", "A/b"], ["a/b"]]):
        table.append(
            spark.createDataFrame([(name, n) for name in schemas], table.columns)
        )
    rows = rows_of(table.read())
    idle_files = table.read("idle").inputFiles()
    assert table.compact() == 4
    assert rows_of(table.read()) == rows
    assert table.misplaced_rows().isEmpty()
    assert (len(table.read("A/b").inputFiles()), table.read("idle").inputFiles()) == (
        1,
        idle_files,
    )


def test_compaction_preserves_concurrent_append(spark, table, monkeypatch):
    inject_before_commit(
        monkeypatch, table, lambda writer: writer.append(spark.range(12, 13))
    )
    assert table.compact() == 2
    assert rows_of(table.read(), "id") == list(zip(range(13)))


def test_compaction_does_not_restore_concurrently_deleted_rows(
    table, monkeypatch, tmp_path
):
    inject_before_commit(monkeypatch, table, TargetTable.truncate)
    assert table.compact() == 0
    assert table.read().isEmpty()
    assert len(list((tmp_path / "data").iterdir())) == 3


def test_partial_paired_commit_rolls_back_after_compaction(spark, table, tmp_path):
    other = TargetTable(spark, str(tmp_path / "other"), "id bigint")
    table.append(spark.range(99, 100), label="paired before a crash")
    assert table.compact() == 3
    commit_both(
        table, table.stage(spark.range(12, 13)), other, other.stage(spark.range(1))
    )
    assert rows_of(table.read(), "id") == list(zip(range(13)))


def test_stream_compacts_micro_batch_output(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_FROM_FOLDERS", 2)
    job = jobs.stream_import_products
    assert_matches_sql(job(spark, odd_dir, tmp_path), expected_sql(job), odd_dir)
    assert Workspace(spark, tmp_path).table("product", "item_id bigint").retired_paths()


def test_stream_crash_after_compaction_causes_no_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, monkeypatch
):
    compact = TargetTable.compact
    job = jobs.stream_import_products

    def compact_then_crash(table, min_folders):
        if compact(table):
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TargetTable, "compact", compact_then_crash)
        job(spark, odd_dir, tmp_path)
    assert_matches_sql(job(spark, odd_dir, tmp_path), expected_sql(job), odd_dir)
