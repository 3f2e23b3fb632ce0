"""Tests that multi-batch streaming results are unaffected by crashes and late-arriving files."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bulkframe import TargetTable, VerificationError, Workspace
from bulkframe.operators import metrics
from bulkframe.plans import expected_sql
from bulkframe.streaming import jobs
from tests.helpers import assert_matches_sql, rows_of, sql_rows

STREAM_TABLE_BY_JOB = {
    jobs.stream_import_products: "product_feed",
    jobs.stream_import_for_customers: "product_feed",
    jobs.stream_safe_retry: "product_feed",
    jobs.stream_filter_by_keys: "product_feed",
    jobs.stream_key_lookup: "lookup_keys",
    jobs.stream_copy_import: "copy_files",
    jobs.stream_operation_metrics: "operation_events",
}

NEW_ITEMS_SQL = """
    SELECT * FROM (
        SELECT CASE WHEN customer IS NULL THEN 'public' ELSE target_schema END AS target_schema,
               product.sku, item_id, product.id, product.price
        FROM product_feed JOIN load_calls USING (load_id) LEFT JOIN tenant_routes USING (customer))
    ANTI JOIN products USING (target_schema, sku) WHERE (target_schema || sku) IS NOT NULL"""


def assert_complete(job, result_df, data_dir: str) -> None:
    if job is not jobs.stream_safe_retry:
        assert_matches_sql(result_df, expected_sql(job), data_dir)
        return
    inserted = rows_of(result_df)
    candidates = set(sql_rows(NEW_ITEMS_SQL, data_dir))
    assert set(inserted) <= candidates
    assert [row[:2] for row in inserted] == sorted({row[:2] for row in candidates})


def test_safe_retry_inserts_one_source_row_per_new_key(spark, data_dir):
    assert_complete(
        jobs.stream_safe_retry, jobs.stream_safe_retry(spark, data_dir), data_dir
    )


def test_each_micro_batch_records_row_and_batch_counts(spark, sample_dir, tmp_path):
    row_count = jobs.stream_import_products(spark, sample_dir, tmp_path).count()
    workspace = Workspace(spark, tmp_path)
    commit_details = [
        commit.details
        for commit in workspace.table("product", "item_id long").commits()
    ]
    assert len(commit_details) == 3
    assert sum(details["affected_rows"] for details in commit_details) == row_count
    assert all(
        details["batches"] == -(-details["affected_rows"] // 1000)
        for details in commit_details
    )
    counters_df = metrics.aggregate_counters(workspace.operation_log().table.read())
    assert [row[:3] for row in rows_of(counters_df)] == [("insert", 3, row_count)]
    null_items = sql_rows(
        "SELECT item_id FROM product_feed WHERE product IS NULL", sample_dir
    )
    assert rows_of(workspace.table("null_items", "item_id long").read()) == sorted(
        null_items
    )


@pytest.mark.parametrize("job", STREAM_TABLE_BY_JOB)
def test_crash_after_commit_does_not_lose_or_duplicate_rows(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    original_commit = TargetTable.commit

    def commit_then_crash(table, writes, **kwargs):
        commit = original_commit(table, writes, **kwargs)
        if str(commit.label).endswith("/1"):
            raise ConnectionError
        return commit

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TargetTable, "commit", commit_then_crash)
        job(spark, odd_dir, tmp_path)
    assert_complete(job, job(spark, odd_dir, tmp_path), odd_dir)


@pytest.mark.parametrize(("job", "name"), STREAM_TABLE_BY_JOB.items())
def test_rerun_ingests_late_arriving_files(spark, odd_dir, tmp_path, job, name):
    input_dir = tmp_path / "data"
    shutil.copytree(
        odd_dir, input_dir, ignore=shutil.ignore_patterns(f"{name}.parquet")
    )
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir()
    source_table = pq.read_table(Path(odd_dir) / table_dir.name)
    for index, part in enumerate(
        [source_table[len(source_table) // 2 :], source_table[: len(source_table) // 2]]
    ):
        pq.write_table(part, table_dir / f"{index}.parquet")
        result_df = job(spark, str(input_dir), tmp_path / "out")
    assert_complete(job, result_df, odd_dir)


def test_modified_single_file_source_is_rejected(spark, odd_dir, tmp_path):
    source_table = pq.read_table(Path(odd_dir) / "product_feed.parquet")
    pq.write_table(source_table[:-5], tmp_path / "product_feed.parquet")
    jobs.stream_import_products(spark, str(tmp_path), tmp_path / "out")
    pq.write_table(source_table, tmp_path / "product_feed.parquet")
    with pytest.raises(VerificationError, match="has changed"):
        jobs.stream_import_products(spark, str(tmp_path), tmp_path / "out")


def test_micro_batches_do_not_read_earlier_output(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_read, read_paths = TargetTable.read, []
    monkeypatch.setattr(
        TargetTable,
        "read",
        lambda table: read_paths.append(table.path) or original_read(table),
    )
    jobs.stream_safe_retry(spark, odd_dir, tmp_path)
    assert read_paths == [f"{tmp_path}/tables/product"]
    assert list((tmp_path / "checkpoints").rglob("*.changelog"))
