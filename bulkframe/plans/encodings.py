"""Jobs that show the exact text encoding loads use for each type. Each is a single projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.functions import types
from bulkframe.plans.catalog import INSPECTION, Catalog


def encode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode text as COPY CSV fields, distinguishing nulls, empty strings and the null marker."""
    fields = [
        types.TEXT.field(F.col(name)).alias(f"{name}_field")
        for name in ("remark", "grade")
    ]
    return _select_per_record(spark, data_dir, *fields)


def encode_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode integers of any length, decimals, booleans and floats as locale-independent text."""
    exact_cols = ("bay", "lane", "units", "meter", "trace_no", "fee", "mass", "passed")
    return _select_per_record(
        spark, data_dir, *map(_encode_column, (*exact_cols, "humidity", "reading"))
    )


def encode_temporals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode dates, times, offsets and instants as ISO text, regardless of session time zone."""
    time = F.col("shift_nanos")
    local_ts = F.col("local_at")
    offset = F.col("offset_seconds")
    return _select_per_record(
        spark,
        data_dir,
        types.DATE.encode(F.col("due_date")).alias("date_text"),
        types.TIME.encode(time).alias("time_text"),
        types.LOCAL_TIMESTAMP.encode(local_ts).alias("local_text"),
        types.OFFSET_TIME.encode_parts(time, offset).alias("offset_time_text"),
        types.OFFSET_TIMESTAMP.encode_parts(local_ts, offset).alias("offset_text"),
        types.INSTANT.encode(F.col("checked_at")).alias("instant_text"),
    )


def encode_bytes_uuids_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode bytes as hex, UUIDs in lowercase and enums by name. Invalid values become null."""
    return _select_per_record(
        spark, data_dir, *map(_encode_column, ("signature", "device", "stage"))
    )


def _encode_column(name: str) -> Column:
    return INSPECTION[name].type.encode(F.col(name)).alias(f"{name}_text")


def _select_per_record(spark: SparkSession, data_dir: str, *texts: Column) -> DataFrame:
    return Catalog(spark, data_dir).table("inspection_feed").select("record_id", *texts)
