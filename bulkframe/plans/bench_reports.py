"""Jobs that summarise and compare the results of load benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.operators import bench_stats, bench_summary
from bulkframe.sources.bench_json import (
    parse_results,
    read_result_files,
    write_summary_csv,
)
from bulkframe.sources.folders import rebalance_for_write, save
from bulkframe.sources.tables import read_table
from bulkframe.sources.workspace import Workspace

BULK_INSERT = "publicCopy"
LARGE_INPUT = 1000

# (baseline, variant) contender pairs; the overhead is the variant's cost over the baseline.
OVERHEADS = {
    "adapter": ("directCopy", "publicCopy"),
    "observability": ("metricsOff", "metricsOn"),
}


def bench_summary_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the raw JSON result files into a CSV summary, and return its rows."""
    return _write_summary(
        read_table(spark, data_dir, "bench_files"), Workspace(spark, out_dir)
    )


def bench_paired_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write paired default-target and runtime-target results to CSV, and return the rows."""
    files = read_table(spark, data_dir, "bench_files")
    multi_schema_files = files.where(F.col("profile").startswith("multi-schema"))
    return _write_paired_summary(multi_schema_files, Workspace(spark, out_dir))


def bench_summary_folder(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the JSON result files in ``folder`` into a CSV summary."""
    return _write_summary(read_result_files(spark, folder), Workspace(spark, out_dir))


def bench_paired_folder(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Pair the results from the JSON files in ``folder`` and write them to CSV."""
    return _write_paired_summary(
        read_result_files(spark, folder), Workspace(spark, out_dir)
    )


def bench_two_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two runs of each case: mean time, throughput and variation."""
    return bench_stats.compare_runs(read_table(spark, data_dir, "bench_results"))


def bench_run_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each campaign's variation between two runs to estimate measurement noise."""
    return bench_stats.compute_run_stability(
        read_table(spark, data_dir, "bench_results"), LARGE_INPUT
    )


def bench_contender_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time that bulk insert saves over each other contender, per input size."""
    return bench_stats.compute_time_savings(
        read_table(spark, data_dir, "bench_results"), BULK_INSERT
    )


def bench_overheads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time and allocation overhead that the public API and metrics add to a load."""
    return bench_stats.compute_overheads(
        read_table(spark, data_dir, "bench_results"), OVERHEADS
    )


def bench_batch_size_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch size with the default."""
    return bench_stats.compare_batch_sizes(read_table(spark, data_dir, "bench_results"))


def bench_winner_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest contender per input size and the crossover points where it changes."""
    return bench_stats.find_fastest_contenders(
        read_table(spark, data_dir, "bench_results")
    )


def _write_summary(files: DataFrame, workspace: Workspace) -> DataFrame:
    summary = bench_summary.summarize(_parse_valid_results(files, workspace))
    write_summary_csv(summary, workspace.files("summary"), "file_id", "result_no")
    return summary


def _write_paired_summary(files: DataFrame, workspace: Workspace) -> DataFrame:
    sides = bench_summary.pair_sides(_parse_valid_results(files, workspace))
    workspace.report("unpaired_results", bench_summary.find_unpaired_cases(sides))
    pairs = bench_summary.compute_paired_differences(sides)
    write_summary_csv(
        pairs, workspace.files("paired_summary"), *bench_summary.PAIR_KEYS
    )
    return pairs


def _parse_valid_results(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Parse and materialize the JSON once for downstream reuse, and report skipped files."""
    parsed = save(parse_results(files))
    workspace.report(
        "skipped_files",
        rebalance_for_write(parsed.where(~F.col("usable")).select("file_id")),
    )
    return parsed.where(F.col("result_no").isNotNull())
