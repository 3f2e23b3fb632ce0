"""Tests for row numbering and batching, using a plain Python sort as the reference."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bulkframe import MappingError, WriteResult
from bulkframe.operators import positions
from tests.helpers import rows_of, settings


def reference_row_numbers(rows: list[tuple[int, int, str]]) -> list[tuple]:
    return [
        (*row, position)
        for call_id in sorted({row[0] for row in rows})
        for position, row in enumerate(
            sorted(r for r in rows if r[0] == call_id), start=1
        )
    ]


@pytest.fixture
def scattered():
    """Return rows with dense, sparse, negative and boundary IDs, including duplicates."""
    rng = random.Random(3)
    ids = {-(2**63), -1, 0, 2**16 - 1, 2**16, 2**40, 2**63 - 1, *range(100, 300)}
    ids |= {rng.getrandbits(bits) for bits in (20, 42, 62) for _ in range(100)}
    return [
        (i % 3, i, f"v{i}") for i in ids for _ in range(rng.choice([1, 1, 1, 2, 9]))
    ]


@pytest.mark.parametrize("window_rows", [positions.WINDOW_ROWS, 4])
def test_row_numbers_match_full_sort(spark, scattered, monkeypatch, window_rows):
    monkeypatch.setattr(positions, "WINDOW_ROWS", window_rows)
    df = spark.createDataFrame(scattered, "call int, id bigint, value string")
    numbered_df = positions.number_rows(df, "id", ["call"])
    assert rows_of(
        numbered_df, "call", "id", "value", "position"
    ) == reference_row_numbers(scattered)


@pytest.mark.parametrize("window_rows", [positions.WINDOW_ROWS, 4])
def test_distinct_rows_with_same_id_are_preserved(spark, monkeypatch, window_rows):
    monkeypatch.setattr(positions, "WINDOW_ROWS", window_rows)
    rows = [
        (1, None, 1.0),
        (1, "a", -0.0),
        (1, "a", 0.0),
        (1, "a", 0.0),
        (1, "b", None),
    ]
    rows += [(2, "", 1.0)]
    df = spark.createDataFrame(rows[::-1], "id int, text string, number double")
    actual = rows_of(
        positions.number_rows(df, "id"), "position", "id", "text", "number"
    )
    assert repr(actual) == repr(
        [(position, *row) for position, row in enumerate(rows, start=1)]
    )


def test_row_numbers_are_global_without_group_keys(spark, scattered):
    df = spark.createDataFrame(scattered, "call int, id bigint, value string")
    expected = list(enumerate(sorted(row[1] for row in scattered), start=1))
    assert rows_of(positions.number_rows(df, "id"), "position", "id") == expected


@pytest.mark.parametrize(
    "order", ["id", "if(id < 300000, 7, id)"], ids=["one call", "one row"]
)
def test_row_numbering_avoids_partition_skew(spark, order):
    df = spark.range(600_000).selectExpr("1 AS call", f"{order} AS id")
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, no_coalesce_conf):
        numbered_df = positions.number_rows(df, "id", ["call"])
        stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.sum("position")
        )
        _, partition_sizes, position_sums = zip(*stats_df.collect())
    assert (sum(partition_sizes), sum(position_sums)) == (
        600_000,
        600_000 * 600_001 // 2,
    )
    assert max(partition_sizes) <= 150_000


def test_running_total_orders_by_sort_keys_then_tiebreakers(spark):
    rows = [(2, 1, "a", 5), (1, 2**50, "b", 3), (1, 2**50, "a", 2), (1, 9, "z", 7)]
    df = spark.createDataFrame(rows, "major int, minor bigint, tie string, weight int")
    sort_keys = [F.col("major"), F.col("minor")]
    totals_df = positions.running_total(
        df, F.col("weight"), sort_keys, ties=[F.col("tie")]
    )
    assert rows_of(totals_df, "before", "weight") == [(0, 7), (7, 2), (9, 3), (12, 5)]


def test_null_id_raises_instead_of_dropping_row(spark):
    df = spark.createDataFrame([(1,), (None,)], "id int")
    with pytest.raises(PySparkException, match="has no place"):
        positions.number_rows(df, "id").collect()


@pytest.mark.parametrize(
    ("count", "sizes"),
    [(0, []), (1, [1]), (3, [3]), (4, [3, 1]), (6, [3, 3]), (7, [3, 3, 1])],
)
def test_only_last_batch_can_be_partial(spark, count, sizes):
    batches_df = (
        positions.assign_batches(spark.range(count), "id", 3)
        .groupBy("batch_no")
        .count()
    )
    assert rows_of(batches_df) == list(enumerate(sizes, start=1))
    assert WriteResult.of(count, 3) == WriteResult(count, len(sizes))


@pytest.mark.parametrize("batch_size", [0, -1, 1.5, True, None])
def test_batch_size_must_be_positive_integer(batch_size):
    with pytest.raises(MappingError):
        positions.validate_batch_size(batch_size)


@pytest.mark.parametrize(
    ("rows", "batches"), [(0, 1), (1, 0), (2, 3), (-1, -1), (-1, 0), (1, -1)]
)
def test_write_result_rejects_invalid_counts(rows, batches):
    with pytest.raises(ValueError, match="cannot make"):
        WriteResult(rows, batches)
