"""Tests for text encoding and decoding of every declared type."""

from __future__ import annotations

import random
import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DayTimeIntervalType,
    MapType,
    StringType,
    StructType,
    TimeType,
    VariantType,
)

from bulkframe import MappingError, types
from bulkframe.functions.temporal import FOUR_DIGIT_YEAR
from tests.helpers import settings

STAGE_ENUM = types.Enum(("READY", "DONE"))
SAMPLE_UUID = "123e4567-e89b-12d3-a456-426614174000"

# Each case is (value type, SQL expression, expected encoded text).
TEXT_ENCODING_CASES = [
    (types.TINYINT, "tinyint(-128)", "-128"),
    (types.SMALLINT, "smallint(32767)", "32767"),
    (types.INT, "int(-2147483648)", "-2147483648"),
    (types.BIGINT, "9223372036854775807L", "9223372036854775807"),
    (types.BIG_INTEGER, f"'-{'9' * 45}'", f"-{'9' * 45}"),
    (types.Numeric(12, 4), "cast(1.23 as decimal(12,4))", "1.2300"),
    (types.Numeric(38), "cast('1E+20' as decimal(38,0))", "100000000000000000000"),
    (types.Numeric(8, 7), "cast('1E-7' as decimal(8,7))", "0.0000001"),
    (types.Numeric(38, 20), "cast(0 as decimal(38,20))", "0.00000000000000000000"),
    (types.Numeric(2, 2), "cast(-0.5 as decimal(2,2))", "-0.50"),
    (types.DOUBLE, "-9.5E100D", "-9.5E100"),
    (types.DOUBLE, "double('-0.0')", "-0.0"),
    (types.DOUBLE, "0.001D", "0.001"),
    (types.DOUBLE, "1E7D", "1.0E7"),
    (types.DOUBLE, "double('NaN')", "NaN"),
    (types.FLOAT, "float('-Infinity')", "-Infinity"),
    (types.FLOAT, "float(1.25)", "1.25"),
    (types.BOOLEAN, "false", "false"),
    (types.UUID, f"'{SAMPLE_UUID}'", SAMPLE_UUID),
    (types.BYTES, "X'00017F80FF'", "\\x00017f80ff"),
    (types.BYTES, "X''", "\\x"),
    (types.CHARACTER, "'😀'", "😀"),
    (STAGE_ENUM, "'DONE'", "DONE"),
    (types.DATE, "DATE '0001-01-01'", "0001-01-01"),
    (types.DATE, "DATE '1582-10-10'", "1582-10-10"),
    (types.DATE, "DATE '-0044-03-15'", "-0044-03-15"),
    (types.INSTANT, "TIMESTAMP '+12345-01-01 00:00:00Z'", "+12345-01-01T00:00:00Z"),
    (types.TIME, "0L", "00:00:00"),
    (types.TIME, "36600500000000L", "10:10:00.5"),
    (types.TIME, "86399999999999L", "23:59:59.999999999"),
    (
        types.LOCAL_TIMESTAMP,
        "TIMESTAMP_NTZ '2025-03-09 02:30:00'",
        "2025-03-09T02:30:00",
    ),
    (
        types.LOCAL_TIMESTAMP,
        "TIMESTAMP_NTZ '1915-03-31 00:00:00.25'",
        "1915-03-31T00:00:00.25",
    ),
    (types.INSTANT, "TIMESTAMP '2025-03-09 02:30:00Z'", "2025-03-09T02:30:00Z"),
    (types.INSTANT, "TIMESTAMP '1969-12-31 23:59:59.25Z'", "1969-12-31T23:59:59.250Z"),
    (
        types.INSTANT,
        "TIMESTAMP '9999-12-31 23:59:59.00001Z'",
        "9999-12-31T23:59:59.000010Z",
    ),
    (types.UTC_OFFSET, "-30", "-00:00:30"),
    (types.OFFSET_TIME, "named_struct('clock', 0L, 'offset_seconds', 0)", "00:00:00Z"),
    (
        types.OFFSET_TIME,
        "named_struct('clock', 0L, 'offset_seconds', -64800)",
        "00:00:00-18:00",
    ),
    (
        types.OFFSET_TIMESTAMP,
        "named_struct('clock', TIMESTAMP_NTZ '2024-02-29 23:00:01.5', 'offset_seconds', 19800)",
        "2024-02-29T23:00:01.5+05:30",
    ),
]

# Invalid strings that must decode to null for the given type.
INVALID_TEXT_CASES = [
    (types.TINYINT, ["128", " 1", "1.0", "1\n", "", "٣"]),
    (types.Numeric(19, 2), ["1.5", "1.500", "+1.50", ".50", "1e2", "1" * 18 + ".00"]),
    (types.DOUBLE, ["1d", "inf", "0x1p3"]),
    (types.BOOLEAN, ["TRUE", "t", "1"]),
    (
        types.UUID,
        [SAMPLE_UUID.upper(), SAMPLE_UUID + "\n", SAMPLE_UUID.replace("-", "")],
    ),
    (types.BYTES, ["00", "\\x0", "\\xzz"]),
    (types.DATE, ["2025-02-30", "2025-2-3", "2025-01-01 "]),
    (types.Date(FOUR_DIGIT_YEAR), ["0000-01-01", "+12345-01-01"]),
    (types.TIME, ["24:00:00", "10:00", "10:00:00."]),
    (
        types.INSTANT,
        ["2025-01-01T00:00:00", "2025-01-01T23:59:60Z", "2025-02-30T00:00:00Z"],
    ),
    (types.INSTANT, ["2025-01-01T00:00:00.1234567Z", "2025-01-01 00:00:00Z"]),
    (types.OFFSET_TIME, ["10:00:00", "10:00:00+18:01", "+01:00"]),
    (types.Text(2), ["abc"]),
    (STAGE_ENUM, ["done", "DONE "]),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_encode_and_decode_are_independent_of_session_settings(spark, zone, ansi):
    with settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        df = spark.range(1)
        encoded = df.select(
            [kind.encode(F.expr(value)) for kind, value, _ in TEXT_ENCODING_CASES]
        ).first()
        decode_matches = df.select(
            [k.decode(F.lit(t)) == F.expr(v) for k, v, t in TEXT_ENCODING_CASES]
        ).first()
    assert list(encoded) == [text for *_, text in TEXT_ENCODING_CASES]
    assert [
        text
        for (*_, text), is_match in zip(TEXT_ENCODING_CASES, decode_matches)
        if not is_match
    ] == []


def test_native_spark_time_type_uses_same_text_format(spark):
    kind = types.resolve_value_type(TimeType())
    with settings(spark, {"spark.sql.timeType.enabled": "true"}):
        round_trip_cols = [
            kind.encode(kind.decode(F.lit(text)))
            for text in ("10:00:00", "23:59:59.25")
        ]
        assert spark.range(1).select(round_trip_cols).first() == (
            "10:00:00",
            "23:59:59.25",
        )


def test_encode_and_decode_preserve_nulls(spark):
    kinds = {kind for kind, *_ in TEXT_ENCODING_CASES}
    encoded = [kind.encode(F.lit(None).cast(kind.spark_type)) for kind in kinds]
    decoded = [kind.decode(F.lit(None).cast("string")) for kind in kinds]
    assert set(spark.range(1).select(*encoded, *decoded).first()) == {None}


@pytest.mark.parametrize(("kind", "texts"), INVALID_TEXT_CASES)
def test_invalid_text_decodes_to_null(spark, kind, texts):
    input_df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert input_df.where(kind.decode(F.col("text")).isNotNull()).collect() == []


def test_encode_returns_canonical_text_or_null(spark):
    cases = [
        (types.BIG_INTEGER, "+007", "7"),
        (types.BIG_INTEGER, "-000", "0"),
        (types.BIG_INTEGER, "-0100", "-100"),
        (types.BIG_INTEGER, "+-1", None),
        (types.BIG_INTEGER, "1\n", None),
        (types.UUID, SAMPLE_UUID.upper(), SAMPLE_UUID),
        (types.UUID, SAMPLE_UUID[:-1], None),
        (types.CHARACTER, "é", None),
        (types.TIME, 86_400 * 10**9, None),
        (types.TIME, -(2**63), None),
        (types.UTC_OFFSET, -(2**31), None),
    ]
    encoded = (
        spark.range(1)
        .select([kind.encode(F.lit(value)) for kind, value, _ in cases])
        .first()
    )
    assert list(encoded) == [text for *_, text in cases]


@pytest.mark.parametrize(("kind", "code"), [(types.FLOAT, "f"), (types.DOUBLE, "d")])
def test_random_floats_round_trip_bit_for_bit(spark, kind, code):
    rng = random.Random(11)
    values = [
        struct.unpack(code, rng.randbytes(struct.calcsize(code))) for _ in range(3000)
    ]
    floats_df = spark.createDataFrame(values, StructType().add("x", kind.spark_type))
    round_trip_df = floats_df.where(~F.isnan("x")).select(
        "x", kind.decode(kind.encode(F.col("x")))
    )
    assert all(
        struct.pack(code, a) == struct.pack(code, b) for a, b in round_trip_df.collect()
    )


def test_enums_round_trip_through_ordinals_and_codes(spark):
    codes = {"READY": 1, "DONE": 7}
    names_df = spark.createDataFrame(
        [("DONE",), ("READY",), ("ready",), (None,)], "name string"
    )
    ordinal = STAGE_ENUM.to_ordinal(F.col("name"))
    code = STAGE_ENUM.to_code(F.col("name"), codes)
    result_df = names_df.select(
        ordinal,
        code,
        STAGE_ENUM.from_ordinal(ordinal),
        STAGE_ENUM.from_code(code, codes),
    )
    null_row = (None,) * 4
    assert result_df.collect() == [
        (1, 7, "DONE", "DONE"),
        (0, 1, "READY", "READY"),
        null_row,
        null_row,
    ]
    with pytest.raises(MappingError):
        STAGE_ENUM.to_code(F.col("name"), {"READY": 1})


@pytest.mark.parametrize(
    "declared",
    [
        ArrayType(StringType()),
        MapType(StringType(), StringType()),
        StructType(),
        DayTimeIntervalType(),
        VariantType(),
        "json",
    ],
)
def test_unsupported_types_are_rejected(declared):
    with pytest.raises(MappingError, match="unsupported type"):
        types.resolve_value_type(declared)
