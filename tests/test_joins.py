"""Tests that ``skew_join`` matches a regular join while letting AQE split skewed partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bulkframe.operators.joins import skew_join
from tests.helpers import final_plan, rows_of, settings

# Lower the AQE size thresholds so small inputs trigger skew handling, and disable broadcast joins.
LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_skew_join_matches_regular_join(spark, how):
    left_rows = [
        ("a", 1, "x"),
        ("a", 1, "y"),
        ("a", 2, "z"),
        (None, 1, "n"),
        ("A", 1, "u"),
    ]
    left = spark.createDataFrame(left_rows, "k string, n int, value string")
    right_rows = [("a", 1, 5), (None, 1, 6), ("b", 1, 7)]
    right = spark.createDataFrame(right_rows, "k string, n long, weight int")
    keys = ["k", "n"]
    assert rows_of(skew_join(left, right, keys, how)) == rows_of(
        left.join(right, keys, how)
    )


def test_nan_matches_nan_and_zero_matches_negative_zero(spark):
    df = spark.createDataFrame([(float("nan"),), (-0.0,), (1.0,)], "x double")
    keys_df = spark.createDataFrame([(float("nan"),), (0.0,)], "x double")
    assert skew_join(df, keys_df, "x", "left_semi").count() == 2


def test_join_keys_respect_collation(spark):
    df, keys_df = (
        spark.sql(f"SELECT '{text}' COLLATE UTF8_LCASE AS k") for text in "aA"
    )
    assert skew_join(df, keys_df, "k").count() == 1


def test_skewed_partition_is_split_between_aggregations_on_join_key(spark):
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("k")
    )
    df = spark.range(0, 300_000, 1, 16).select(skewed_key, "id")
    min_df = df.groupBy("k").agg(F.min("id").alias("first"))
    offset_sum = F.sum(F.col("id") - F.col("first"))
    with settings(spark, LARGE_JOIN_CONF):
        assert "skew=true" in final_plan(
            skew_join(df, min_df, "k").groupBy("k").agg(offset_sum)
        )
        assert "skew=true" not in final_plan(
            df.join(min_df, "k").groupBy("k").agg(offset_sum)
        )
