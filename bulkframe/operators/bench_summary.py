"""Summarize the raw benchmark results read by `sources.bench_json`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulkframe.functions.columns import first_match, matches
from bulkframe.operators.bench_stats import percent_of, rows_per_second

PAIR_KEYS = ("file_id", "operation", "api", "size")

# Map benchmark class and method naming patterns to the labels used in the paired summary.
OPERATION_BY_CLASS_WORD = {"Insert": "insert", "Lookup": "lookup"}
OTHER_OPERATION = "target-resolution"
API_BY_CLASS_WORD = {"Jpa": "spring-data-jpa"}
API_BY_METHOD_PREFIX = {"lowLevel": "pgjdbc", "springDataJdbc": "spring-data-jdbc"}
OTHER_API = "core"
DEFAULT_SIDE_METHODS = ("defaultTarget", "samePrebuiltTarget")
DEFAULT_SIDE_WORD = "DefaultTarget"

_SIDES = ("default", "runtime")


def summarize(results: DataFrame) -> DataFrame:
    """Return one row per result with its class and method, size, time, throughput and allocation."""
    size, batch_size = (
        _parse_number(name, "[+-]?[0-9]+", "bigint") for name in ("size", "batch_size")
    )
    return results.select(
        "file_id",
        "result_no",
        F.substring_index("benchmark", ".", -2).alias("benchmark"),
        size.alias("size"),
        batch_size.alias("batch_size"),
        F.col("score").alias("ms_per_op"),
        "error",
        rows_per_second(size, F.col("score")).alias("rows_per_second"),
        "bytes_per_op",
    )


def pair_sides(results: DataFrame) -> DataFrame:
    """Pair the first ``default`` and first ``runtime`` result in each `PAIR_KEYS` group.

    Either side may be null. The operation, API and side are derived from class and method names.
    """
    class_name, method = (
        F.split_part("benchmark", F.lit("."), F.lit(index)) for index in (-2, -1)
    )
    operations = [
        (label, class_name.contains(word))
        for word, label in OPERATION_BY_CLASS_WORD.items()
    ]
    apis = [
        (label, class_name.contains(word)) for word, label in API_BY_CLASS_WORD.items()
    ]
    apis += [
        (label, method.startswith(prefix))
        for prefix, label in API_BY_METHOD_PREFIX.items()
    ]
    operation = first_match(operations, OTHER_OPERATION)
    api = first_match(apis, OTHER_API)
    is_default = method.isin(*DEFAULT_SIDE_METHODS) | method.contains(DEFAULT_SIDE_WORD)
    allocation = F.coalesce("bytes_per_op", F.lit(0.0)).alias("bytes_per_op")
    metrics = F.struct("score", "error", "unit", allocation)
    size = F.coalesce("size", "cardinality").alias("size")
    return results.groupBy(
        "file_id", operation.alias("operation"), api.alias("api"), size
    ).agg(
        F.min_by(metrics, F.when(is_default, F.col("result_no"))).alias("default"),
        F.min_by(metrics, F.when(~is_default, F.col("result_no"))).alias("runtime"),
        F.min("result_no").alias("first_result_no"),
    )


def find_unpaired_cases(pairs: DataFrame) -> DataFrame:
    """Return the cases from `pair_sides` that are missing a default or runtime result."""
    missing_side = first_match((side, F.col(side).isNull()) for side in _SIDES).alias(
        "missing_side"
    )
    return pairs.select(*PAIR_KEYS, "first_result_no", missing_side).dropna(
        subset=["missing_side"]
    )


def compute_paired_differences(pairs: DataFrame) -> DataFrame:
    """Compute the overhead of a runtime target over the default target for each complete pair."""
    default, runtime = map(F.col, _SIDES)
    delta = runtime["score"] - default["score"]
    size = _parse_number(
        "size", r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", "double"
    )
    num_rows = F.when(F.col("operation") != OTHER_OPERATION, size)
    return pairs.dropna(subset=list(_SIDES)).select(
        *PAIR_KEYS,
        default["unit"].alias("unit"),
        *(
            F.col(s)[name].alias(f"{s}_{name}")
            for s in _SIDES
            for name in ("score", "error")
        ),
        delta.alias("delta"),
        F.coalesce(percent_of(delta, default["score"]), F.lit(0.0)).alias(
            "delta_percent"
        ),
        *(
            rows_per_second(num_rows, F.col(s)["score"]).alias(f"rows_per_second_{s}")
            for s in _SIDES
        ),
        *(F.col(s)["bytes_per_op"].alias(f"{s}_bytes_per_op") for s in _SIDES),
        (runtime["bytes_per_op"] - default["bytes_per_op"]).alias(
            "allocation_delta_bytes"
        ),
    )


def _parse_number(column: str, pattern: str, spark_type: str) -> Column:
    return F.when(matches(F.col(column), pattern), F.col(column).try_cast(spark_type))
