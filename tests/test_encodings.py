"""Tests for encoding and mapping jobs whose output SQL would format differently."""

from __future__ import annotations

import math
import re

import numpy as np

from bulkframe.plans.encodings import encode_numbers
from bulkframe.plans.mappings import map_user_converters
from tests.helpers import rows_of, sql_rows


def unless_null(convert, value):
    return None if value is None else convert(value)


def big_integer(text: str) -> str | None:
    return str(int(text)) if re.fullmatch("[+-]?[0-9]+", text) else None


def assert_float_round_trips(
    text: str | None, value: float | None, dtype: type
) -> None:
    if value is None or not math.isfinite(value):
        special_values = {
            "None": None,
            "nan": "NaN",
            "inf": "Infinity",
            "-inf": "-Infinity",
        }
        assert text == special_values[str(value)]
        return
    is_fixed_notation = value == 0 or dtype(1e-3) <= abs(value) < 1e7
    assert re.fullmatch(
        r"-?\d+\.\d+" if is_fixed_notation else r"-?\d\.\d+E-?\d+", text
    )
    assert dtype(text).tobytes() == dtype(value).tobytes()


def test_numbers_are_encoded_losslessly(spark, data_dir):
    source_rows = sql_rows(
        """SELECT record_id, bay, lane, units, meter, trace_no, fee, mass, passed, humidity, reading
           FROM inspection_feed ORDER BY record_id""",
        data_dir,
    )
    to_fixed = "{:f}".format
    encoders = [
        int,
        str,
        str,
        str,
        str,
        big_integer,
        to_fixed,
        to_fixed,
        lambda flag: str(flag).lower(),
    ]
    for encoded, row in zip(
        rows_of(encode_numbers(spark, data_dir)), source_rows, strict=True
    ):
        assert encoded[:-2] == tuple(map(unless_null, encoders, row))
        assert_float_round_trips(encoded[-2], row[-2], np.float32)
        assert_float_round_trips(encoded[-1], row[-1], np.float64)


def test_converters_match_python_reference(spark, data_dir):
    items = sql_rows(
        """SELECT item_id, product.name, product.price, product.tags
           FROM product_feed WHERE product IS NOT NULL ORDER BY item_id""",
        data_dir,
    )
    assert rows_of(map_user_converters(spark, data_dir)) == [
        (
            item_id,
            name,
            unless_null(str.upper, name),
            unless_null(lambda amount: amount * 100, price),
            unless_null(
                lambda values: "|".join(tag for tag in values if tag is not None), tags
            ),
        )
        for item_id, name, price, tags in items
    ]
