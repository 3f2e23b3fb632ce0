"""Tests for declared and derived mappings, converters, and restoring nested items."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from bulkframe import (
    ColumnSpec,
    MappingError,
    Reference,
    TableMapping,
    derive_mapping,
    guarded,
    python_converter,
    types,
)
from bulkframe.operators.derive import prefixed_lower_case
from tests.helpers import rows_of

ITEM_SCHEMA = """
    id bigint,
    homeAddress struct<zipCode: string, geo: struct<latitude: double, longitude: double>>,
    depot struct<id: struct<region: string, number: int>, name: string>,
    tags array<string>"""


@pytest.fixture
def items(spark):
    rows = [
        (1, ("1010", (48.2, 16.4)), (("north", 7), "Main"), ["a"]),
        (2, ("", None), (("south", None), None), None),
        (3, None, None, []),
        (4, (None, (None, None)), (None, "Unsaved"), None),
    ]
    return spark.createDataFrame(rows, ITEM_SCHEMA)


def derive_items_mapping(items, **options):
    options = {"references": {"depot": Reference()}, "omit": ["tags"], **options}
    return derive_mapping(items.schema, **options)


@pytest.mark.parametrize("names", [[], [""], [" \t"], ["id", "sku", "id"]])
def test_rejects_empty_blank_and_duplicate_column_names(names):
    with pytest.raises(MappingError):
        TableMapping(ColumnSpec(name, types.TEXT) for name in names)


def test_columns_preserve_order_and_exact_names_and_can_share_a_source_field(items):
    mapping = TableMapping(
        [
            ColumnSpec('zip "Code"', types.TEXT, "homeAddress.zipCode"),
            ColumnSpec("a.`b`", types.BIGINT, "id"),
            ColumnSpec("id", types.BIGINT),
        ]
    )
    flat_df = mapping.project(items.where("id = 1"))
    assert flat_df.columns == ['zip "Code"', "a.`b`", "id"]
    assert rows_of(flat_df.select(mapping.record())) == [("1010,1,1",)]


def test_derived_mapping_flattens_embedded_structs_and_keeps_only_reference_keys(items):
    flat_df = derive_items_mapping(items).project(items)
    assert flat_df.columns == [
        "id",
        "home_address_zip_code",
        "home_address_geo_latitude",
        "home_address_geo_longitude",
        "depot_id_region",
        "depot_id_number",
    ]
    assert rows_of(flat_df) == [
        (1, "1010", 48.2, 16.4, "north", 7),
        (2, "", None, None, "south", None),
        (3, None, None, None, None, None),
        (4, None, None, None, None, None),
    ]


def test_restored_struct_is_null_iff_all_its_columns_are_null(items):
    mapping = derive_items_mapping(items)
    assert mapping.project(items).select(mapping.restored()).orderBy(
        "id"
    ).collect() == [
        (1, ("1010", (48.2, 16.4)), (("north", 7),)),
        (2, ("", None), (("south", None),)),
        (3, None, None),
        (4, None, None),
    ]


def test_naming_strategies_overrides_and_reference_columns(items):
    mapping = derive_items_mapping(
        items,
        naming=prefixed_lower_case("x_"),
        references={"depot": Reference(columns=("region", "number"))},
        omit=["tags", "homeAddress.geo"],
        overrides=[
            ColumnSpec("twice", types.BIGINT, "id", convert=lambda value: value * 2)
        ],
    )
    assert mapping.names == ["twice", "x_homeaddress_zipcode", "region", "number"]
    assert rows_of(mapping.project(items))[0] == (2, "1010", "north", 7)


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"omit": []}, "collection 'tags'"),
        ({"omit": ["tags", "labels"]}, "no field 'labels'"),
        ({"naming": lambda path: path[0]}, "repeats"),
        ({"naming": lambda path: " "}, "blank"),
        ({"references": {"depot": Reference(primary_key=("code",))}}, "primary key"),
        (
            {"references": {"depot": Reference(columns=("one",))}},
            "needs 2 column names",
        ),
    ],
)
def test_derive_mapping_rejects_invalid_options(items, options, message):
    with pytest.raises(MappingError, match=message):
        derive_items_mapping(items, **options)


def test_reference_must_join_on_primary_key():
    with pytest.raises(MappingError, match="primary key"):
        Reference(primary_key=("id",), joined_on=("name",))


def test_generated_id_must_be_mapped_and_requires_another_column():
    with pytest.raises(MappingError, match="no column"):
        TableMapping([ColumnSpec("id", types.UUID)], id_column="other")
    with pytest.raises(MappingError, match="at least one column"):
        TableMapping([ColumnSpec("id", types.BIGINT)], id_column="id").without_id()


@pytest.mark.parametrize(
    "column", [ColumnSpec("id", types.TEXT), ColumnSpec("gone", types.TEXT)]
)
def test_schema_mismatch_is_rejected_before_reading_rows(items, column):
    unreadable_df = items.where(F.raise_error("a row was read").isNull())
    with pytest.raises(MappingError):
        TableMapping([column]).project(unreadable_df)


def test_numeric_cast_to_declared_type_must_be_lossless(spark):
    mapping = TableMapping.of(price=types.Numeric(5, 1))
    prices_df = spark.createDataFrame(
        [Decimal("1.50"), Decimal("4321.55")], "decimal(9,2)"
    )
    prices_df = prices_df.toDF("price")
    assert rows_of(mapping.project(prices_df.where("price < 2"))) == [(Decimal("1.5"),)]
    with pytest.raises(PySparkException, match="'price' does not fit") as exc_info:
        mapping.project(prices_df).collect()
    assert "4321" not in str(exc_info.value)


def test_export_rejects_value_invalid_for_its_type(spark):
    mapping = TableMapping.of(device=types.UUID)
    devices_df = spark.createDataFrame([("broken-device",)], "device string")
    with pytest.raises(PySparkException, match="'device' does not fit") as exc_info:
        devices_df.select(mapping.record()).collect()
    assert "broken-device" not in str(exc_info.value)


def test_null_bypasses_python_and_expression_converters(spark):
    to_upper = python_converter(str.upper, types.TEXT)
    mapping = TableMapping(
        [
            ColumnSpec("upper", types.TEXT, "name", convert=to_upper),
            ColumnSpec("constant", types.INT, "name", convert=lambda _: F.lit(1)),
            ColumnSpec("fields", types.INT, python_converter(len, types.INT)),
        ]
    )
    names_df = spark.createDataFrame([("straße",), (None,)], "name string")
    assert rows_of(mapping.project(names_df)) == [(None, None, 1), ("STRASSE", 1, 1)]


@pytest.mark.parametrize(
    ("convert", "cause"),
    [
        (python_converter(int, types.INT), "int failed, caused by ValueError"),
        (
            guarded(lambda text: text.try_cast("int"), "no integer"),
            "failed, caused by no integer",
        ),
    ],
)
def test_converter_error_includes_cause_and_omits_input_value(spark, convert, cause):
    mapping = TableMapping([ColumnSpec("number", types.INT, "text", convert=convert)])
    valid_df = spark.createDataFrame([("12",), (None,)], "text string")
    assert rows_of(mapping.project(valid_df)) == [(None,), (12,)]
    invalid_df = spark.createDataFrame([("12",), ("not-for-the-log",)], "text string")
    with pytest.raises(
        PySparkException, match=f"column 'number': converter {cause}"
    ) as exc_info:
        mapping.project(invalid_df).collect()
    assert "not-for-the-log" not in str(exc_info.value)


def test_converter_requires_supported_return_type():
    with pytest.raises(MappingError):
        python_converter(str.split, ArrayType(StringType()))
