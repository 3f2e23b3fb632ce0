"""Read-only audit jobs that validate calls, items and targets before or after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.functions.columns import any_of
from bulkframe.operators import constraints, hierarchy, ids, routing
from bulkframe.operators.merge import compare_with_stored
from bulkframe.operators.positions import (
    DEFAULT_BATCH_SIZE,
    assign_batches,
    number_rows,
)
from bulkframe.plans.catalog import BUSINESS_KEY, INSPECTION, PRODUCT, Catalog
from bulkframe.sources.target_table import SCHEMA


def id_policy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload against its first record's id policy and report the first violation."""
    records = Catalog(spark, data_dir).inspections()
    policies = records.locate(ids.infer_id_policies(records, "id"))
    position = F.col("position").alias("error_position")
    return policies.select(
        "upload_id", "id_policy", "generated_rows", "assigned_rows", position
    )


def declared_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that do not match their declared type, by upload, position and column."""
    records = Catalog(spark, data_dir).inspections()
    type_mismatches = INSPECTION.misfits()
    invalid_cols = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in type_mismatches.items()))
    )
    flagged = records.select(
        F.when(any_of(type_mismatches.values()), invalid_cols).alias("columns")
    )
    return number_rows(flagged.rows, "record_id", ["upload_id"]).select(
        "upload_id",
        F.col("position").alias("record_position"),
        "record_id",
        F.explode("columns").alias("column_name"),
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every constraint that each item would violate in its schema, not just the first."""
    catalog = Catalog(spark, data_dir)
    feed = catalog.items()
    rules = catalog.constraints()
    calls = routing.filter_accepted(catalog.load_routes())
    items = feed.where(~feed.null_item).select(*PRODUCT.values(feed.rows, feed.item))
    violations = constraints.find_violations(
        items, rules, catalog.table("products"), calls
    )
    return constraints.list_violations(
        feed.of(calls, "left_semi"), violations, rules
    ).select(
        "load_id",
        F.col("position").alias("item_position"),
        "item_id",
        F.col("fault").alias("sql_state"),
        "column_name",
    )


def load_batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each load into batches in input order and return the bounds of each batch."""
    catalog = Catalog(spark, data_dir)
    calls = (
        catalog.table("load_calls")
        .select("load_id", "batch_size")
        .fillna(DEFAULT_BATCH_SIZE)
    )
    items = catalog.items().select().of(calls.where(F.col("batch_size") > 0))
    return (
        assign_batches(items.rows, "item_id", F.col("batch_size"), ["load_id"])
        .groupBy("load_id", "batch_no")
        .agg(
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
            F.min("item_id").alias("first_item_id"),
            F.max("item_id").alias("last_item_id"),
            F.count("*").alias("row_count"),
        )
    )


def load_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply verify each load by comparing its first and last items with the stored rows."""
    catalog = Catalog(spark, data_dir)
    feed = catalog.items()
    compare_cols = ["sku", "category", "name", "price", "created_at", "shipping_city"]
    items = feed.select(*PRODUCT.values(feed.rows, feed.item)).where(
        F.col("id").isNotNull()
    )
    boundary_aggs = [
        agg_fn(
            F.struct(F.lit(label).alias("spot"), "item_id", "id", *compare_cols),
            "item_id",
        )
        for label, agg_fn in (("first", F.min_by), ("last", F.max_by))
    ]
    samples = (
        items.rows.groupBy("load_id")
        .agg(F.array(*boundary_aggs).alias("ends"))
        .join(routing.filter_accepted(catalog.customer_loads()), "load_id")
        .select("load_id", SCHEMA, F.inline("ends"))
    )
    comparison = compare_with_stored(
        samples, catalog.table("products"), [SCHEMA, "id"], compare_cols
    )
    return comparison.select("load_id", "spot", "item_id", "verdict")


def feed_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before an import, count each load's new, changed, unchanged and null-key items."""
    catalog = Catalog(spark, data_dir)
    feed = catalog.items()
    calls = routing.filter_accepted(catalog.load_routes())
    compare_cols = ["category", "name", "price", "status"]
    items = feed.select(
        *PRODUCT.only("sku", *compare_cols).values(feed.rows, feed.item)
    )
    deduplicated = items.with_rows(items.rows.distinct()).of(calls).rows
    comparison = compare_with_stored(
        deduplicated, catalog.table("products"), BUSINESS_KEY, compare_cols
    )
    verdict = F.col("verdict")
    has_null_key = F.col("sku").isNull()
    counts = comparison.groupBy("load_id").agg(
        F.count_if((verdict == "missing") & ~has_null_key).alias("new_items"),
        F.count_if(verdict == "different").alias("changed_items"),
        F.count_if(verdict == "equal").alias("unchanged_items"),
        F.count_if(has_null_key).alias("keyless_items"),
    )
    return calls.join(counts, "load_id", "left").fillna(0)


def target_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers and stored rows per schema, including empty schemas."""
    catalog = Catalog(spark, data_dir)
    return routing.totals_by_schema(
        catalog.listed_schemas().withColumn("customers", F.lit(1)),
        catalog.table("products").select(SCHEMA, F.lit(1).alias("row_count")),
    )


def target_authorization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each call has a known customer and requests that customer's schema."""
    catalog = Catalog(spark, data_dir)
    inserts, lookups = (
        catalog.table(table).select(
            F.lit(operation).alias("operation"),
            F.col(id_col).alias("call_id"),
            "customer",
            "mapped_schema",
            "runtime_target",
        )
        for operation, table, id_col in (
            ("insert", "load_calls", "load_id"),
            ("lookup", "lookup_calls", "lookup_id"),
        )
    )
    checked = routing.authorize(inserts.union(lookups), catalog.table("tenant_routes"))
    return checked.select(
        "operation", "call_id", "allowed_schema", "asked_schema", "verdict"
    )


def parent_first_load_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign makers to load waves, parents first, since bulk inserts do not cascade."""
    return hierarchy.assign_load_waves(
        Catalog(spark, data_dir).table("makers"), "maker_id", "parent_id"
    )
