"""Tests for atomic target table writes and isolation between target schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bulkframe import (
    BulkError,
    ConflictError,
    MappingError,
    TargetTable,
    VerificationError,
    Workspace,
)
from bulkframe.sources.folders import save, shared_folder, temporary_steps
from bulkframe.sources.target_table import commit_both, schema_folder
from tests.helpers import rows_of, settings

EDGE_CASE_SCHEMA_NAMES = [
    "shop",
    "SHOP",
    "shop ",
    "0042",
    "42",
    "b2b/net=50%",
    'outlet "east"',
    "almacén",
    "almacén",
    "😀*{a,b}[c]",
    "",
    "..",
    "__HIVE_DEFAULT_PARTITION__",
    "x" * 300,
]


@pytest.fixture
def table(spark, tmp_path):
    return TargetTable(spark, str(tmp_path), "id bigint")


@pytest.fixture
def schemas(spark, tmp_path):
    table = TargetTable(spark, str(tmp_path), "id bigint", per_schema=True)
    rows = [(name, index) for index, name in enumerate(EDGE_CASE_SCHEMA_NAMES)]
    table.append(spark.createDataFrame(rows, table.columns))
    return table


def test_staged_write_is_invisible_until_committed(spark, table):
    staged_write = table.stage(spark.range(3))
    assert (staged_write.row_count, table.read().count()) == (3, 0)
    table.commit([staged_write])
    with pytest.raises(BulkError, match="cannot be rolled back"):
        staged_write.rollback()
    assert TargetTable(spark, table.path, table.columns).read().count() == 3


def test_rollback_deletes_staged_files(spark, table, tmp_path):
    table.stage(spark.range(3)).rollback()
    assert not list(tmp_path.rglob("*.parquet"))


def test_empty_write_creates_no_commit_or_files(spark, table, tmp_path):
    assert table.append(spark.range(0)).row_count == 0
    assert table.commits() == []
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_failed_replace_preserves_existing_rows(spark, table):
    table.append(spark.range(2))
    failing_df = spark.range(0, 80, 1, 8).where(
        F.assert_true(F.col("id") != 79).isNull()
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert rows_of(table.read()) == [(0,), (1,)]


def test_row_count_mismatch_prevents_commit(spark, table):
    with pytest.raises(VerificationError, match="expected 4, counted 3"):
        table.append(spark.range(3), expected_rows=4)
    assert table.commits() == []


def test_append_with_same_label_is_idempotent(spark, table):
    first_commit = table.append(spark.range(3), label="monday")
    assert table.append(spark.range(5), label="monday") == first_commit
    assert table.read().count() == 3


def test_concurrent_appends_all_commit(spark, table):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(table.append, [spark.range(10)] * 4))
    assert table.read().count() == 40


def test_replace_based_on_stale_version_raises_conflict(spark, table, tmp_path):
    version = table.version()
    doubled_df = table.read().select((F.col("id") * 2).alias("id"))
    table.append(spark.range(1, 2))
    with pytest.raises(ConflictError):
        table.replace(doubled_df.union(spark.range(1)), based_on=version)
    assert rows_of(table.read()) == [(1,)]
    assert len(list((tmp_path / "data").iterdir())) == 1


def test_crash_between_paired_commits_does_not_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    first, second = (
        TargetTable(spark, f"{tmp_path}/{name}", "id bigint") for name in "ab"
    )
    original_commit = first.commit

    def commit_then_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        patch.setattr(first, "commit", None)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(first, "commit", commit_then_crash)
        commit_both(
            first, first.stage(spark.range(1)), second, second.stage(spark.range(1))
        )
    assert (first.read().count(), second.read().count()) == (1, 0)
    commit_both(
        first, first.stage(spark.range(1)), second, second.stage(spark.range(1))
    )
    assert (first.read().count(), second.read().count()) == (1, 1)


def test_replace_can_read_from_the_same_table(spark, table):
    first_commit = table.append(spark.range(3))
    table.replace(table.read().select((F.col("id") * 2).alias("id")))
    assert rows_of(table.read()) == [(0,), (2,), (4,)]
    assert table.retired_paths() == table.paths_of(first_commit)


def test_reads_are_isolated_for_edge_case_schema_names(schemas):
    for index, name in enumerate(EDGE_CASE_SCHEMA_NAMES):
        assert rows_of(schemas.read(name)) == [(name, index)]
    assert schemas.read("unknown").count() == 0


def test_replace_and_truncate_preserve_similarly_named_schemas(spark, schemas):
    schemas.replace_schemas(spark.createDataFrame([("shop", 100)], schemas.columns))
    schemas.truncate(["42", "almacén"])
    expected = {name: index for index, name in enumerate(EDGE_CASE_SCHEMA_NAMES)} | {
        "shop": 100
    }
    del expected["42"], expected["almacén"]
    assert rows_of(schemas.read()) == sorted(expected.items())
    schemas.truncate()
    assert schemas.read().count() == 0


def test_large_write_coalesces_small_partitions_and_splits_skewed_ones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("bulkframe.sources.target_table.DIRECT_WRITE_TASKS", 0)
    table = TargetTable(spark, str(tmp_path), "id bigint", per_schema=True)
    target_schema = F.when(F.col("id") % 1000 == 0, "small").otherwise("hot")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        table.append(
            spark.range(0, 200_000, 1, 20).withColumn("target_schema", target_schema)
        )
    assert len(table.read("small").inputFiles()) == 1
    assert len(table.read("hot").inputFiles()) > 3


def test_row_in_wrong_schema_partition_is_detected(spark, schemas):
    assert schemas.misplaced_rows().isEmpty()
    [partition_dir] = (
        p for p in schemas.paths_of(schemas.commits()[0]) if schema_folder("shop") in p
    )
    schemas.read("SHOP").write.parquet(partition_dir, mode="append")
    reopened_table = TargetTable(spark, schemas.path, schemas.columns, per_schema=True)
    assert rows_of(reopened_table.misplaced_rows()) == [("SHOP", 1)]


def test_row_without_target_schema_is_rejected(spark, schemas):
    with pytest.raises(PySparkException, match="no target schema"):
        schemas.append(spark.range(1))


def test_columns_resolve_by_name_and_defaults_fill_only_missing_columns(
    spark, tmp_path
):
    table = TargetTable(
        spark,
        str(tmp_path),
        "sku string, note string, origin string, length int",
        defaults={"note": "default", "origin": "default"},
        computed={"length": F.length("sku")},
    )
    table.append(spark.createDataFrame([(None, "a😀")], "note string, sku string"))
    assert rows_of(table.read()) == [("a😀", None, "default", 2)]
    for select_expr in ("1 AS length", "1 AS sku", "'a' AS unknown"):
        with pytest.raises(MappingError):
            table.append(spark.sql(f"SELECT {select_expr}"))


def test_checkpoints_use_shared_folder_and_only_temporary_ones_are_deleted(spark):
    persistent_df = save(spark.range(5))
    with temporary_steps():
        temp_files = save(persistent_df).inputFiles()
    assert all(urlparse(shared_folder(spark)).path in file for file in temp_files)
    assert not any(Path(urlparse(file).path).exists() for file in temp_files)
    assert persistent_df.count() == 5


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(BulkError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"


def test_new_run_preserves_earlier_reports(spark, tmp_path):
    first_report_df = Workspace(spark, tmp_path).report("sizes", spark.range(1))
    Workspace(spark, tmp_path).report("sizes", spark.range(2))
    assert first_report_df.count() == 1
    assert Workspace(spark, tmp_path).latest_report("sizes").count() == 2
