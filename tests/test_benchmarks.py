"""Tests for the benchmark jobs and their output files."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from bulkframe import Workspace
from bulkframe.plans import bench_reports, bench_runs
from tests.helpers import rows_of, sql_rows


def read_csv_rows(output_dir: Path) -> list[dict[str, str]]:
    files = sorted((output_dir / "files").rglob("part-*.csv"))
    return [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_insert_benchmarks_load_all_products(spark, data_dir, tmp_path):
    [(count, price_sum)] = sql_rows(
        "SELECT count(*), coalesce(sum(price), 0) FROM products", data_dir
    )
    runs = [
        *(("copy_csv", size) for size in (100, 1000, 10_000, 100_000)),
        ("table_append", 1000),
    ]
    rows = rows_of(bench_runs.bench_insert_run(spark, data_dir, tmp_path))
    assert [row[:6] for row in rows] == [
        (name, size, count, -(-count // size), count, price_sum) for name, size in runs
    ]
    assert all(
        ms > 0 and throughput == pytest.approx(count * 1000 / ms)
        for *_, ms, throughput in rows
    )

    summary_df = bench_reports.bench_summary_folder(spark, f"{tmp_path}/files")
    assert rows_of(summary_df, "benchmark", "batch_size", "size", "ms_per_op") == [
        (f"Insert.{row[0]}", row[1], count, pytest.approx(row[6])) for row in rows
    ]


def test_lookup_benchmarks_match_rows_for_first_n_skus(spark, data_dir, tmp_path):
    products = sql_rows("SELECT sku, price FROM products", data_dir)
    expected = []
    for name in ("in_list", "staged_keys"):
        for count in (10, 100, 1000, 10_000):
            keys = set(sorted({sku for sku, _ in products})[:count])
            prices = [price for sku, price in products if sku in keys]
            expected.append((name, count, len(keys), len(prices), sum(prices)))
    rows = rows_of(bench_runs.bench_lookup_run(spark, data_dir, tmp_path))
    assert [row[:5] for row in rows] == expected
    assert bench_reports.bench_summary_folder(spark, f"{tmp_path}/files").count() == 8


def test_summary_csv_preserves_file_order_and_reports_skipped_files(
    spark, odd_dir, tmp_path
):
    summary_df = bench_reports.bench_summary_csv(spark, odd_dir, tmp_path)
    csv_rows = read_csv_rows(tmp_path)
    assert list(csv_rows[0]) == summary_df.columns
    result_keys = [(int(row["file_id"]), int(row["result_no"])) for row in csv_rows]
    assert result_keys == rows_of(summary_df, "file_id", "result_no")
    skipped = rows_of(Workspace(spark, tmp_path).latest_report("skipped_files"))
    candidate_ids = sql_rows(
        "SELECT file_id FROM bench_files WHERE content <> '[]'", odd_dir
    )
    assert set(skipped) == set(candidate_ids) - {key[:1] for key in result_keys}


def test_paired_csv_is_sorted_and_reports_unpaired_results(spark, odd_dir, tmp_path):
    paired_df = bench_reports.bench_paired_csv(spark, odd_dir, tmp_path)
    cases = [
        (int(row["file_id"]), row["operation"], row["api"], row["size"] or None)
        for row in read_csv_rows(tmp_path)
    ]
    assert cases == rows_of(paired_df, "file_id", "operation", "api", "size") != []
    unpaired = rows_of(Workspace(spark, tmp_path).latest_report("unpaired_results"))
    assert {row[-1] for row in unpaired} == {"default", "runtime"}
    assert {row[:4] for row in unpaired}.isdisjoint(cases)


def test_malformed_json_and_hidden_files_are_skipped_and_reported(spark, tmp_path):
    valid = '[{"benchmark": "a.b", "primaryMetric": {"score": 1}}]'
    # The malformed files are synthetic test data.
    malformed = [
        f'{valid}, "x": 1',
        f'{valid}, "complete": true}} junk',
        valid.replace("1", "NaN"),
    ]
    malformed += [f"{valid}] junk", f"{valid}, {valid}"]
    files = {f"{n}.json": text for n, text in enumerate(malformed)} | {
        "_hidden.json": valid
    }
    (tmp_path / "in").mkdir()
    for name, text in (files | {"sound.json": f" {valid}\n"}).items():
        (tmp_path / "in" / name).write_text(text)
    assert (
        bench_reports.bench_summary_folder(spark, f"{tmp_path}/in", tmp_path).count()
        == 1
    )
    skipped_df = Workspace(spark, tmp_path).latest_report("skipped_files")
    assert [Path(path).name for (path,) in rows_of(skipped_df, "file_id")] == sorted(
        files
    )
