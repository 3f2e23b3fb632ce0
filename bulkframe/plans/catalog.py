"""Catalog tables, mappings and constraints shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bulkframe.functions import types
from bulkframe.functions.temporal import FOUR_DIGIT_YEAR
from bulkframe.operators import routing
from bulkframe.operators.constraints import (
    Constraint,
    ForeignKey,
    Unique,
    check,
    not_null,
)
from bulkframe.operators.feed import Feed
from bulkframe.operators.mapping import ColumnSpec, TableMapping
from bulkframe.sources.folders import rebalance_for_write, save
from bulkframe.sources.tables import read_table
from bulkframe.sources.target_table import SCHEMA
from bulkframe.sources.workspace import Workspace

PRODUCT_TABLE = routing.TableName("product")

PRICE = types.Numeric(19, 2)
STATUS = types.Enum(("ACTIVE", "DISABLED"))
PRIORITY = types.Enum(("LOW", "HIGH"))
STAGE = types.Enum(("READY", "DONE"))

# Integer codes used to store priorities.
_HIGH_PRIORITY = 9
_LOW_PRIORITY = 1

# IDs and status are mapped as plain text so that loads store the source values unchanged.
PRODUCT = TableMapping(
    [
        ColumnSpec("id", types.TEXT),
        ColumnSpec("sku", types.TEXT),
        ColumnSpec("category", types.TEXT),
        ColumnSpec("name", types.TEXT),
        ColumnSpec("price", PRICE),
        ColumnSpec("status", types.TEXT),
        ColumnSpec(
            "priority",
            types.INT,
            convert=lambda name: F.when(name == "HIGH", _HIGH_PRIORITY).otherwise(
                _LOW_PRIORITY
            ),
            restore=lambda code: F.when(code == _HIGH_PRIORITY, "HIGH").otherwise(
                "LOW"
            ),
        ),
        ColumnSpec("shipping_city", types.TEXT, "shipping.city"),
        ColumnSpec("shipping_geo_latitude", types.DOUBLE, "shipping.geo.latitude"),
        ColumnSpec("shipping_geo_longitude", types.DOUBLE, "shipping.geo.longitude"),
        ColumnSpec("maker_id", types.TEXT, "maker.id"),
        ColumnSpec("created_at", types.INSTANT),
    ]
)

BASIC_PRODUCT = PRODUCT.only("id", "sku", "category", "name", "price")
SHIPPED_PRODUCT = PRODUCT.only(*BASIC_PRODUCT.names, "shipping_city")

BUSINESS_KEY = (SCHEMA, "sku")

# Label of the commit that seeds a table with the existing products.
INITIAL_COPY = "initial copy"

LEDGER_ENTRY = TableMapping(
    [
        ColumnSpec("id", types.UUID, nullable=False),
        ColumnSpec("code", types.Text(32), nullable=False),
        ColumnSpec("description", types.Text(160), nullable=False),
        ColumnSpec("amount", PRICE, nullable=False),
        ColumnSpec("active", types.BOOLEAN, nullable=False),
        ColumnSpec("business_date", types.Date(FOUR_DIGIT_YEAR), nullable=False),
        ColumnSpec("created_at", types.Instant(FOUR_DIGIT_YEAR), nullable=False),
        ColumnSpec("note", types.Text(80)),
    ]
)

DUMPED_PRODUCT = TableMapping(
    [
        ColumnSpec("id", types.UUID, nullable=False),
        ColumnSpec("sku", types.TEXT, nullable=False),
        ColumnSpec("category", types.TEXT, nullable=False),
        ColumnSpec("name", types.TEXT, nullable=False),
        ColumnSpec("price", PRICE, nullable=False),
        ColumnSpec("shipping_city", types.TEXT),
    ]
)

INSPECTION = TableMapping.of(
    remark=types.TEXT,
    grade=types.CHARACTER,
    bay=types.TINYINT,
    lane=types.SMALLINT,
    units=types.INT,
    meter=types.BIGINT,
    trace_no=types.BIG_INTEGER,
    fee=types.Numeric(12, 4),
    mass=types.Numeric(38, 20),
    humidity=types.FLOAT,
    reading=types.DOUBLE,
    passed=types.BOOLEAN,
    device=types.UUID,
    stage=STAGE,
    signature=types.BYTES,
    due_date=types.DATE,
    shift_nanos=types.TIME,
    local_at=types.LOCAL_TIMESTAMP,
    checked_at=types.INSTANT,
    offset_seconds=types.UTC_OFFSET,
)


def build_target_columns(metadata_ddl: str, mapping: TableMapping) -> StructType:
    """Build a target schema: the columns in ``metadata_ddl``, followed by the mapped columns."""
    return StructType([*StructType.fromDDL(metadata_ddl), *mapping.schema])


def to_item_feed(df: DataFrame) -> Feed:
    """Wrap ``product_feed`` rows in a feed of items grouped by load."""
    return Feed(df, "load_id", "item_id", "product")


def to_key_feed(df: DataFrame) -> Feed:
    """Wrap ``lookup_keys`` rows in a feed of keys grouped by lookup."""
    return Feed(df, "lookup_id", "key_id")


@dataclass(frozen=True)
class Catalog:
    """Reader for the input tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def basic_products(self) -> DataFrame:
        """Return the existing products with their schema name and the `BASIC_PRODUCT` columns."""
        return self.table("products").select(SCHEMA, *BASIC_PRODUCT.names)

    def items(self) -> Feed:
        """Return the item feed for all insert calls."""
        return to_item_feed(self.table("product_feed"))

    def usable_items(
        self, workspace: Workspace, required: Sequence[str] = ()
    ) -> DataFrame:
        """Return the non-null items that have a target schema and all ``required`` fields.

        Rejected items are listed in the ``left_out`` report.
        """
        feed = self.items()
        df = routing.route_rows(feed, self.load_routes())
        df = routing.mark_rejected(df, "null_item", feed.null_item)
        for name in required:
            df = routing.mark_rejected(
                df, f"null_{name}", F.col(feed.item)[name].isNull()
            )
        rejected_df = routing.refused(df).select("item_id", "load_id", "refusal")
        workspace.report("left_out", rebalance_for_write(rejected_df))
        return routing.filter_accepted(df)

    def keys(self) -> Feed:
        """Return the key feed for all lookup calls."""
        return to_key_feed(self.table("lookup_keys"))

    def inspections(self) -> Feed:
        """Return the inspection record feed for all uploads."""
        return Feed(self.table("inspection_feed"), "upload_id", "record_id")

    def customer_loads(self, *extra_cols: str) -> DataFrame:
        """Return each insert call's customer schema or rejection reason, plus ``extra_cols``."""
        return self._routed("load_calls").select(
            "load_id", SCHEMA, "refusal", *extra_cols
        )

    def load_routes(self, *extra_cols: str) -> DataFrame:
        """Materialize `customer_loads` as a table for joining to the feed.

        Spark cannot estimate the size of a join result and would shuffle the feed to join with it.
        A materialized table has a known size, so Spark broadcasts it if it is small enough.
        """
        return save(self.customer_loads(*extra_cols))

    def customer_lookups(self, *extra_cols: str) -> DataFrame:
        """Return each lookup call's customer schema or rejection reason, plus ``extra_cols``."""
        return self._routed("lookup_calls").select(
            "lookup_id", SCHEMA, "refusal", *extra_cols
        )

    def listed_schemas(self) -> DataFrame:
        """Return the schema name of each customer in the routing table."""
        return self.table("tenant_routes").select(SCHEMA)

    def constraints(self) -> list[Constraint]:
        """Return the product table's constraints in evaluation order."""
        return [
            *map(not_null, BASIC_PRODUCT.names),
            check("price", F.col("price") > 0),
            Unique("id"),
            Unique("sku"),
            ForeignKey(self.table("makers"), "maker_id"),
        ]

    def _routed(self, calls_table: str) -> DataFrame:
        return routing.route_by_customer(
            self.table(calls_table), self.table("tenant_routes")
        )
