"""Jobs that benchmark this library's loads and lookups. Verification is excluded from the timings.

Results are written as JSON in the format that `bench_reports.bench_summary_folder` reads.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from bulkframe.errors import VerificationError
from bulkframe.functions.columns import ceil_div, total
from bulkframe.operators import copy_csv, lookup
from bulkframe.operators.bench_stats import rows_per_second
from bulkframe.operators.loads import WriteResult
from bulkframe.operators.positions import DEFAULT_BATCH_SIZE, number_rows
from bulkframe.plans.catalog import (
    BASIC_PRODUCT,
    PRODUCT,
    Catalog,
    build_target_columns,
)
from bulkframe.sources.folders import Folder, save
from bulkframe.sources.load_test_rows import load_test_rows
from bulkframe.sources.workspace import Workspace

BATCH_SIZES = (100, 1000, 10_000, 100_000)
KEY_COUNTS = (10, 100, 1000, 10_000)

TIMED_PRODUCT = PRODUCT.only(*BASIC_PRODUCT.names, "created_at")


def bench_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic load-test dataset with the same row count as the catalog."""
    return load_test_rows(spark, Catalog(spark, data_dir).table("products").count())


def bench_insert_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Benchmark loading the catalog as COPY CSV batches of several sizes, and as a typed table.

    Each batch is stored as a table row rather than a file, so that small batch sizes measure
    batching cost instead of file system overhead.
    """
    workspace = Workspace(spark, out_dir)
    products = (
        Catalog(spark, data_dir)
        .table("products")
        .select("row_id", *TIMED_PRODUCT.names)
    )
    source = save(number_rows(products, "row_id").drop("row_id"))
    expected = _fingerprint(source)
    batch_table = workspace.table(
        "copy_csv", "batch_no bigint, row_count bigint, payload string"
    )
    typed_table = workspace.table(
        "table_append", build_target_columns("position bigint", TIMED_PRODUCT)
    )
    writers = [(_CopyCsvWriter(batch_size), batch_table) for batch_size in BATCH_SIZES]
    writers.append((_TableAppendWriter(DEFAULT_BATCH_SIZE), typed_table))

    results = []
    for writer, table in writers:
        name, batch_size, observation = writer.name, writer.batch_size, Observation()
        table.truncate()
        rows = writer.encode(source).observe(
            observation, writer.rows_sent().alias("rows")
        )
        _, elapsed_ms = _time_action(table.append, rows)
        actual = _fingerprint(writer.decode(table.read()))
        if actual != expected:
            raise VerificationError(
                f"{name} with batches of {batch_size} stored other rows than it got"
            )
        write_counts = astuple(WriteResult.of(observation.get["rows"], batch_size))
        results.append(
            (
                name,
                batch_size,
                *write_counts,
                actual.rows,
                actual.price_total,
                elapsed_ms,
            )
        )

    measurements = (
        (name, {"size": rows, "batchSize": size}, ms)
        for name, size, rows, *_, ms in results
    )
    _write_results(workspace, "Insert", measurements)
    timings = spark.createDataFrame(
        results,
        "contender string, batch_size int, affected_rows bigint, batches bigint,"
        " stored_rows bigint, price_total decimal(38,2), elapsed_ms double",
    )
    throughput = rows_per_second(F.col("affected_rows"), F.col("elapsed_ms"))
    return timings.withColumn("rows_per_second", throughput)


def bench_lookup_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Benchmark lookups by literal IN list against a staged key table, at increasing key counts."""
    workspace = Workspace(spark, out_dir)
    target = Catalog(spark, data_dir).table("products")
    first_skus = save(
        target.select("sku").distinct().orderBy("sku").limit(max(KEY_COUNTS))
    )
    skus = sorted(row.sku for row in first_skus.collect())

    results = []
    for key_count in KEY_COUNTS:
        key_list = skus[:key_count]
        staged_keys = first_skus.where(F.col("sku") <= max(key_list, default=""))
        strategies = {
            "in_list": partial(lookup.find_listed, target, "sku", key_list),
            "staged_keys": partial(lookup.find_rows, target, staged_keys, ["sku"]),
        }
        for name, find in strategies.items():
            stats, ms = _time_action(_materialize_lookup, find)
            if set(stats.skus) != set(key_list):
                raise VerificationError(
                    f"{name} found other skus than the {key_count} asked for"
                )
            results.append(
                (name, key_count, len(key_list), stats.rows, stats.price_total, ms)
            )

    measurements = (
        (name, {"size": keys_used}, ms) for name, _, keys_used, *_, ms in results
    )
    _write_results(workspace, "Lookup", measurements)
    return spark.createDataFrame(
        results,
        "contender string, key_count int, keys_used bigint, found_rows bigint,"
        " price_total decimal(38,2), elapsed_ms double",
    )


def _time_action(action: Callable, *args: object) -> tuple[object, float]:
    start_time = time.perf_counter()
    result = action(*args)
    return result, (time.perf_counter() - start_time) * 1000


def _fingerprint(rows: DataFrame) -> Row:
    """Return the invariants a load must preserve: row count, price sum, first and last row hash."""
    row_hash = F.xxhash64(*TIMED_PRODUCT.names)
    return rows.agg(
        F.count("*").alias("rows"),
        total("price").alias("price_total"),
        F.min_by(row_hash, "position"),
        F.max_by(row_hash, "position"),
    ).first()


@dataclass(frozen=True)
class _TableAppendWriter:
    """Write strategy that appends rows without encoding them."""

    batch_size: int
    name = "table_append"

    def encode(self, rows: DataFrame) -> DataFrame:
        return rows

    def rows_sent(self) -> Column:
        return F.count("*")

    def decode(self, stored: DataFrame) -> DataFrame:
        return stored


@dataclass(frozen=True)
class _CopyCsvWriter:
    """Write strategy that encodes rows as one COPY CSV payload per batch."""

    batch_size: int
    name = "copy_csv"

    def encode(self, rows: DataFrame) -> DataFrame:
        batch_no = ceil_div(F.col("position"), self.batch_size).alias("batch_no")
        lines = rows.select("position", batch_no, TIMED_PRODUCT.record().alias("line"))
        return copy_csv.build_batch_payloads(lines, ["batch_no"])

    def rows_sent(self) -> Column:
        return total("row_count")

    def decode(self, stored: DataFrame) -> DataFrame:
        records = copy_csv.split_files(
            stored.withColumnRenamed("batch_no", "file_id"), "payload"
        )
        position = (F.col("file_id") - 1) * self.batch_size + F.col("record_no")
        return copy_csv.decode_records(
            records, TIMED_PRODUCT, keep=[position.alias("position")]
        )


def _materialize_lookup(find: Callable[[], DataFrame]) -> Row:
    """Fully evaluate a lookup. Hashing every column of every row prevents column pruning."""
    return (
        find()
        .agg(
            F.count("*").alias("rows"),
            total("price").alias("price_total"),
            F.collect_set("sku").alias("skus"),
            F.bit_xor(F.xxhash64("*")),
        )
        .first()
    )


def _write_results(
    workspace: Workspace,
    suite: str,
    timings: Iterable[tuple[str, dict[str, int], float]],
) -> None:
    results = [
        {
            "benchmark": f"bulkframe.{suite}.{contender}",
            "params": {name: str(value) for name, value in parameters.items()},
            "primaryMetric": {"score": elapsed_ms, "scoreUnit": "ms/op"},
        }
        for contender, parameters, elapsed_ms in timings
    ]
    folder = Folder(workspace.spark, workspace.files("results"))
    folder.publish_text(f"{suite.lower()}.json", json.dumps(results, indent=2))
