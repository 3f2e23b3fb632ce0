"""Synthetic load test data. Each row depends only on its index, so any size is reproducible."""

from __future__ import annotations

from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# These constants define the dataset. Changing them makes results incomparable with earlier runs.
ID_PREFIX = "00000000-005e-ed14-"
AMOUNT_STEP_CENTS = 104_729
AMOUNT_CYCLE_CENTS = 100_000_000
FIRST_DATE = "2024-01-01"
DATE_CYCLE_DAYS = 3650
FIRST_INSTANT = datetime(2024, 1, 1, tzinfo=UTC)
INSTANT_STEP_SECONDS = 17
NULL_NOTE_EVERY = 7


def load_test_rows(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate ledger rows with a zero-based ``row_index``, in parallel and without a shuffle."""
    index = F.col("row_index")
    serial = index + 1
    index_str = index.cast("string")
    high_hex = _hex(F.shiftright(serial, 48), 4)
    low_hex = _hex(serial % 2**48, 12)
    padded_index = F.lpad(index_str, F.greatest(F.length(index_str), F.lit(8)), "0")
    cents = index % AMOUNT_CYCLE_CENTS * AMOUNT_STEP_CENTS % AMOUNT_CYCLE_CENTS
    day_offset = (index % DATE_CYCLE_DAYS).cast("int")
    epoch_seconds = index * INSTANT_STEP_SECONDS + int(FIRST_INSTANT.timestamp())
    columns = {
        "id": F.concat(F.lit(ID_PREFIX), high_hex, F.lit("-"), low_hex),
        "code": F.concat(F.lit("BENCH-"), padded_index),
        "description": F.concat(F.lit("deterministic benchmark row "), index_str),
        "amount": (cents.cast("decimal(9,0)") * Decimal("0.01")).cast("decimal(19,2)"),
        "active": index % 2 == 0,
        "business_date": F.date_add(F.lit(FIRST_DATE).cast("date"), day_offset),
        "created_at": F.timestamp_seconds(epoch_seconds),
        "note": F.when(
            index % NULL_NOTE_EVERY != 0, F.concat(F.lit("nullable note "), index_str)
        ),
    }
    return spark.range(num_rows).toDF("row_index").withColumns(columns)


def _hex(number: Column, width: int) -> Column:
    return F.lpad(F.lower(F.hex(number)), width, "0")
