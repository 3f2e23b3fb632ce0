"""Jobs that map nested items to columns: references, enums, converters, defaults and naming."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.functions import types
from bulkframe.functions.converters import guarded
from bulkframe.operators.derive import Reference, derive_mapping, prefixed_lower_case
from bulkframe.operators.mapping import ColumnSpec, TableMapping
from bulkframe.plans.catalog import PRIORITY, PRODUCT_TABLE, STATUS, Catalog
from bulkframe.repository import BulkRepository
from bulkframe.sources.workspace import Workspace

# Custom encodings of the status enum.
STATUS_LETTERS = {name: name[0] for name in STATUS.names}
STATUS_CODES = {"ACTIVE": 1, "DISABLED": 7}

# The target table's default value for columns omitted from an insert.
TARGET_DEFAULT = "database-value"


def map_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each item's maker and depot to foreign keys without storing the referenced entities."""
    items = _read_non_null_items(spark, data_dir)
    depot_key = ("depot_region", "depot_local_no")
    mapping = derive_mapping(
        items.schema["product"].dataType,
        references={"maker": Reference(), "depot": Reference(columns=depot_key)},
        omit=["tags"],
    )
    return mapping.only("sku", "maker_id", *depot_key).project(
        items, "product", keep=["item_id"]
    )


def map_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode enums by name, ordinal and custom code, and flag undeclared enum names."""
    to_letter = partial(STATUS.to_code, codes=STATUS_LETTERS)
    to_code = partial(STATUS.to_code, codes=STATUS_CODES)
    mapping = TableMapping(
        [
            ColumnSpec("status_name", STATUS, "status", convert=STATUS.encode),
            ColumnSpec(
                "status_ordinal", types.INT, "status", convert=STATUS.to_ordinal
            ),
            ColumnSpec("status_letter", types.CHARACTER, "status", convert=to_letter),
            ColumnSpec("status_code", types.INT, "status", convert=to_code),
            ColumnSpec(
                "priority_ordinal", types.INT, "priority", convert=PRIORITY.to_ordinal
            ),
            ColumnSpec("undeclared", types.BOOLEAN, _has_undeclared_name),
        ]
    )
    return mapping.project(
        _read_non_null_items(spark, data_dir), "product", keep=["item_id"]
    )


def map_user_converters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map items using user-defined accessors and converters, each with a declared type.

    A converter error fails the job and reports the column and cause, but not the value.
    """
    to_upper = guarded(_locale_independent_upper, "text that is not valid UTF-8")
    to_cents = guarded(_to_cents, "a price of more than 19 digits")
    join_tags = guarded(
        lambda tags: F.concat_ws("|", tags), "tags that cannot be joined"
    )
    mapping = TableMapping(
        [
            ColumnSpec("name", types.TEXT),
            ColumnSpec("name_upper", types.TEXT, "name", convert=to_upper),
            ColumnSpec(
                "price_cents",
                types.Numeric(19),
                lambda item: item["price"],
                convert=to_cents,
            ),
            ColumnSpec("tag_list", types.TEXT, "tags", convert=join_tags),
        ]
    )
    return mapping.project(
        _read_non_null_items(spark, data_dir), "product", keep=["item_id"]
    )


def map_defaults_and_omissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert only the mapped columns. The target populates the rest but keeps explicit nulls."""
    table = Workspace(spark, out_dir).table(
        "product_note",
        "item_id bigint, sku string, note string, origin string, sku_length int",
        defaults={"note": TARGET_DEFAULT, "origin": TARGET_DEFAULT},
        computed={"sku_length": F.length("sku")},
    )
    mapping = TableMapping(
        [
            ColumnSpec("item_id", types.BIGINT),
            ColumnSpec("sku", types.TEXT, "product.sku"),
            ColumnSpec("note", types.TEXT, "product.note"),
        ]
    )
    BulkRepository(table, mapping, PRODUCT_TABLE).insert(
        _read_non_null_items(spark, data_dir)
    )
    return table.read()


def map_by_naming_strategy(
    spark: SparkSession, data_dir: str, prefix: str = "x_"
) -> DataFrame:
    """Derive flattened columns from the item schema and count non-null and null values in each."""
    items = _read_non_null_items(spark, data_dir)
    mapping = derive_mapping(
        items.schema["product"].dataType,
        naming=prefixed_lower_case(prefix),
        references={"maker": Reference(), "depot": Reference()},
        omit=["tags"],
    )
    non_null_counts = [
        F.count(column.stored_value(F.col("product"))) for column in mapping.columns
    ]
    profile = [
        F.struct(
            F.lit(index + 1).alias("column_no"),
            F.lit(".".join(column.path)).alias("source_path"),
            F.lit(column.name).alias("column_name"),
            non_null_counts[index].alias("filled_rows"),
            (F.count("*") - non_null_counts[index]).alias("null_rows"),
        )
        for index, column in enumerate(mapping.columns)
    ]
    return items.agg(F.array(*profile).alias("profile")).select(F.inline("profile"))


def _read_non_null_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Catalog(spark, data_dir)
        .table("product_feed")
        .where(F.col("product").isNotNull())
    )


def _has_undeclared_name(product: Column) -> Column:
    is_declared = STATUS.admits(product["status"]) & PRIORITY.admits(
        product["priority"]
    )
    return F.coalesce(~is_declared, F.lit(False))


def _locale_independent_upper(text: Column) -> Column:
    # With the default collation, upper() depends on the JVM locale (e.g. Turkish casing rules).
    return F.upper(F.collate(F.try_validate_utf8(text), "UNICODE"))


def _to_cents(price: Column) -> Column:
    return F.try_multiply(price, F.lit(100)).try_cast("decimal(19,0)")
