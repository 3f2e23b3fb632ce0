"""Jobs that insert the feed into one table or multiple schemas, under each failure policy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.functions import types
from bulkframe.operators import ids, loads, routing
from bulkframe.operators.mapping import ColumnSpec, TableMapping
from bulkframe.operators.resume import resume_load
from bulkframe.operators.serial import evaluate_loads_serially
from bulkframe.plans.catalog import (
    BASIC_PRODUCT,
    INITIAL_COPY,
    INSPECTION,
    PRODUCT,
    PRODUCT_TABLE,
    Catalog,
    build_target_columns,
)
from bulkframe.sources.folders import temporary_steps
from bulkframe.sources.target_table import SCHEMA, TargetTable
from bulkframe.sources.workspace import Workspace

COMMITTED = "committed"

_IDS = "load_id bigint, item_id bigint"

CHECKED_PRODUCT = PRODUCT.only(*BASIC_PRODUCT.names, "maker_id")

UPLOADED_RECORD = TableMapping(
    [
        ColumnSpec("stored_id", types.BIGINT, "id"),
        INSPECTION["remark"],
        INSPECTION["fee"],
    ],
    id_column="stored_id",
)


def import_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert all loads into one table and return each load's row and batch counts or its error."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    calls = catalog.table("load_calls").select("load_id", "batch_size")
    table = workspace.table("product", BASIC_PRODUCT.schema)
    results = loads.insert_loads(
        calls, catalog.items(), BASIC_PRODUCT, table, workspace
    )
    return results.select(
        "load_id", "outcome", "error_position", "affected_rows", "batches"
    )


def import_mapped_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten nested products using the full mapping, write them and return the table."""
    workspace = Workspace(spark, out_dir)
    feed = Catalog(spark, data_dir).items()
    values = PRODUCT.values(feed.rows, feed.item)
    table = workspace.table("product", build_target_columns("item_id bigint", PRODUCT))
    table.append(loads.drop_null_items(feed, workspace).rows.select("item_id", *values))
    return table.read()


def import_for_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert all loads into their customers' schemas in a single write and return the full table.

    A load with an unknown customer or a null item writes no rows; the report gives the reason.
    """
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    table = _partitioned_product_table(workspace, BASIC_PRODUCT)
    loads.insert_loads(
        catalog.customer_loads(), catalog.items(), BASIC_PRODUCT, table, workspace
    )
    return table.read()


def import_to_runtime_targets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert each load into the caller-specified schema, if the mapping allows that target."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    routed_df = routing.route_by_runtime_target(
        catalog.table("load_calls"), PRODUCT_TABLE.table
    )
    calls = workspace.report("targets", routed_df.select("load_id", SCHEMA, "refusal"))
    table = workspace.table("product", BASIC_PRODUCT.schema, per_schema=True)
    results = loads.insert_loads(
        calls, catalog.items(), BASIC_PRODUCT, table, workspace
    )
    return results.select("load_id", "outcome", SCHEMA, "affected_rows", "batches")


def import_all_or_nothing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each load as one transaction that rolls back on a null item or constraint violation."""
    catalog = Catalog(spark, data_dir)
    results = _insert_with_constraints(
        catalog, catalog.load_routes(), out_dir, autocommit=False
    )
    return results.select("load_id", _commit_outcome(), "error_position", "rows_kept")


def import_autocommit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Commit each load batch by batch, keeping the batches committed before its first error."""
    catalog = Catalog(spark, data_dir)
    calls = catalog.load_routes("batch_size")
    results = _insert_with_constraints(catalog, calls, out_dir, autocommit=True)
    return results.select("load_id", _commit_outcome(), "failed_batch", "rows_kept")


def import_then_rollback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage each load, commit or roll back as its caller requests, and count rows per schema."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    products = catalog.basic_products()
    feed = catalog.items()
    table = _partitioned_product_table(workspace, BASIC_PRODUCT)
    table.append(products, label=INITIAL_COPY)

    calls = catalog.customer_loads("rolled_back")
    results = loads.insert_loads(calls, feed, BASIC_PRODUCT, table, workspace)
    reported_counts = results.where(F.col("outcome") == loads.OK).select(
        SCHEMA,
        F.col("affected_rows").alias("rows_reported"),
        F.when(F.col("rolled_back"), F.col("affected_rows")).alias("rows_rolled_back"),
    )
    return routing.totals_by_schema(
        products.select(SCHEMA, F.lit(1).alias("rows_before")),
        reported_counts,
        table.read().select(SCHEMA, F.lit(1).alias("rows_after")),
        catalog.listed_schemas(),
    )


def import_resume_after_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the feed in two attempts: the first stops halfway and the second resumes.

    The attempts share no state except the table directory. Every item is written exactly once.
    """
    workspace = Workspace(spark, out_dir)
    mapping = PRODUCT.only("id", "sku", "name", "price")
    columns = build_target_columns(
        "item_id bigint, position bigint, batch_no bigint, attempt int", mapping
    )
    feed = loads.drop_null_items(Catalog(spark, data_dir).items(), workspace)
    items = mapping.project(feed.rows, feed.item, keep=["item_id"])

    resume_load(
        items, workspace.table("product", columns), "item_id", commits=2, stop_after=1
    )
    reopened_table = workspace.table("product", columns)
    resume_load(items, reopened_table, "item_id")
    position = F.col("position").alias("item_position")
    return reopened_table.read().select(
        "item_id", position, "batch_no", *mapping.names, "attempt"
    )


def import_generated_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert uploads with caller-assigned or generated IDs, rejecting uploads that mix the two."""
    workspace = Workspace(spark, out_dir)
    feed = Catalog(spark, data_dir).inspections()
    metadata_cols = ["record_id", "upload_id", "id_policy"]
    columns = build_target_columns(
        "record_id bigint, upload_id bigint, id_policy string", UPLOADED_RECORD
    )
    table = workspace.table("inspection", columns)
    mapping_without_id = UPLOADED_RECORD.without_id()
    version = table.version()

    mixed_uploads = ids.infer_id_policies(feed, "id").where(
        F.col("fault_id").isNotNull()
    )
    rejected_df = workspace.report("mixed_uploads", feed.locate(mixed_uploads))
    needs_id = ids.is_generated(feed.rows, "id")
    policy = F.when(needs_id, ids.GENERATED).otherwise(ids.ASSIGNED)
    records = feed.without(rejected_df).rows.withColumn("id_policy", policy)

    assigned_df = UPLOADED_RECORD.project(records.where(~needs_id), keep=metadata_cols)
    used_ids = feed.rows.select("id").union(table.read().select("stored_id"))
    generated_df = ids.generate_ids(
        mapping_without_id.project(records.where(needs_id), keep=metadata_cols),
        "stored_id",
        "record_id",
        used_ids,
    )
    table.append(assigned_df.unionByName(generated_df), based_on=version)
    given_id = F.when(F.col("id_policy") == ids.ASSIGNED, F.col("stored_id")).alias(
        "given_id"
    )
    return table.read().select(*metadata_cols, given_id, *UPLOADED_RECORD.names)


def import_with_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert valid items and quarantine the rest, so an invalid item does not fail its load."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    table = _partitioned_product_table(workspace, CHECKED_PRODUCT)
    metadata_ddl = f"{_IDS}, {SCHEMA} string, disposition string"
    quarantine = workspace.table(
        "quarantine", build_target_columns(metadata_ddl, CHECKED_PRODUCT)
    )
    loads.insert_with_quarantine(
        catalog.load_routes(),
        catalog.items(),
        CHECKED_PRODUCT,
        table,
        quarantine,
        catalog.constraints(),
        _stored(catalog, table),
    )
    output_cols = ["item_id", "load_id", SCHEMA]
    loaded_df = table.read().select(
        *output_cols, F.lit(loads.LOADED).alias("disposition")
    )
    return loaded_df.union(quarantine.read().select(*output_cols, "disposition"))


def import_serial_commits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Commit concurrent loads as if they ran serially, enforcing unique SKUs per schema."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    table = _partitioned_product_table(workspace, BASIC_PRODUCT)
    feed = catalog.items()
    items = feed.select(*BASIC_PRODUCT.values(feed.rows, feed.item))
    calls = catalog.load_routes("submitted_at").withColumn(
        "turn", F.unix_micros("submitted_at")
    )
    version = table.version()
    with temporary_steps():
        evaluated_df = evaluate_loads_serially(
            calls, items, "sku", _stored(catalog, table)
        )
        results = workspace.report("loads", evaluated_df)
    accepted_items = loads.successful_items(feed, BASIC_PRODUCT, results)
    table.append(
        accepted_items.rows, expected_rows=loads.rows_kept(results), based_on=version
    )
    return results.select("load_id", _commit_outcome(), "blocked_by", "rows_kept")


def _partitioned_product_table(
    workspace: Workspace, mapping: TableMapping
) -> TargetTable:
    return workspace.table(
        "product", build_target_columns(_IDS, mapping), per_schema=True
    )


def _stored(catalog: Catalog, table: TargetTable) -> DataFrame:
    """Return the existing unique key values from the catalog and from previous imports."""
    key_cols = [SCHEMA, "id", "sku"]
    return (
        catalog.table("products").select(key_cols).union(table.read().select(key_cols))
    )


def _insert_with_constraints(
    catalog: Catalog, calls: DataFrame, out_dir: str | None, *, autocommit: bool
) -> DataFrame:
    workspace = Workspace(catalog.spark, out_dir)
    table = workspace.table(
        "product", build_target_columns(f"{SCHEMA} string, {_IDS}", CHECKED_PRODUCT)
    )
    return loads.insert_loads(
        calls,
        catalog.items(),
        CHECKED_PRODUCT,
        table,
        workspace,
        catalog.constraints(),
        _stored(catalog, table),
        autocommit=autocommit,
    )


def _commit_outcome() -> Column:
    outcome = F.col("outcome")
    return F.when(outcome == loads.OK, COMMITTED).otherwise(outcome).alias("outcome")
