"""Maintenance jobs for an already populated catalog: merge, upsert, reload and isolation check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.errors import verify_count
from bulkframe.functions.columns import total
from bulkframe.operators import loads, merge, metrics, routing
from bulkframe.operators.joins import skew_join
from bulkframe.operators.lookup import Lookups
from bulkframe.plans.catalog import (
    BASIC_PRODUCT,
    BUSINESS_KEY,
    INITIAL_COPY,
    Catalog,
    build_target_columns,
)
from bulkframe.sources.folders import save
from bulkframe.sources.target_table import SCHEMA, TargetTable
from bulkframe.sources.workspace import Workspace


def merge_new_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert only the SKUs missing from each schema and return the new rows. Safe to retry."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    table = _seed_product_table(catalog, workspace, "item_id bigint")
    items = _get_valid_items(catalog, workspace, required=BASIC_PRODUCT.names)
    commit = merge.insert_if_absent(table, items, BUSINESS_KEY, "item_id")
    return table.read_commit(commit).select(
        *BUSINESS_KEY, "item_id", "id", "category", "name", "price"
    )


def catalog_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest item per SKU into each schema and return the merged table."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    options = {"per_schema": True, "defaults": {"change_kind": "unchanged"}}
    table = _seed_product_table(catalog, workspace, "change_kind string", **options)
    items = _get_valid_items(catalog, workspace, required=BASIC_PRODUCT.names)
    merge.upsert(
        table, items, BUSINESS_KEY, "item_id", updatable=["category", "name", "price"]
    )
    return table.read().select(
        *BUSINESS_KEY, "id", "category", "name", "price", "change_kind"
    )


def reset_and_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite every schema present in the feed, leaving the other schemas unchanged."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    table = _seed_table_with_origin(
        catalog, workspace, copied="kept", loaded="reloaded"
    )
    table.replace_schemas(_get_valid_items(catalog, workspace).drop("item_id"))
    return table.read()


def target_isolation_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Verify that no rows leak between schemas: truncate, load, count, look up, truncate again.

    The job fails unless, for every schema, both the stored row count and the number of rows found
    by its own SKUs match the input row count. ``shared_found`` counts the rows whose SKU was also
    sent to another schema, which a leak could have mixed up.
    """
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    table = workspace.table("isolation_probe", BASIC_PRODUCT.schema, per_schema=True)
    items = _get_valid_items(catalog, workspace, required=["sku"]).drop("item_id")
    table.truncate()
    try:
        table.append(items)
        sent_counts = save(
            items.groupBy(*BUSINESS_KEY).agg(F.count("*").alias("sent_rows"))
        )
        schemas_per_sku = sent_counts.groupBy("sku").agg(
            F.count("*").alias("recipients")
        )
        stored_counts = (
            table.read().groupBy(*BUSINESS_KEY).agg(F.count("*").alias("stored_rows"))
        )
        joined_counts = stored_counts.join(sent_counts, list(BUSINESS_KEY), "left")
        row_count = F.col("stored_rows")
        is_own_key = F.col("sent_rows").isNotNull()
        match_counts = skew_join(joined_counts, schemas_per_sku, "sku", "left").select(
            SCHEMA,
            row_count,
            F.when(is_own_key, row_count).alias("own_found"),
            F.when(F.col("recipients") > is_own_key.cast("int"), row_count).alias(
                "shared_found"
            ),
        )
        totals = routing.totals_by_schema(
            sent_counts.drop("sku"), match_counts, catalog.listed_schemas()
        )
        report = workspace.report("isolation", totals)
        mismatches = report.where("stored_rows != sent_rows OR own_found != sent_rows")
        verify_count(
            "schemas that hold other rows than were sent", 0, mismatches.count()
        )
        verify_count(
            "rows in another schema's folder", 0, table.misplaced_rows().count()
        )
        return report
    finally:
        table.truncate()


def import_then_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the service end to end: import all loads, run all lookups on them and record metrics.

    Returns the rows matched by each lookup. Logs one event per call to ``operation_events``.
    """
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    inserts, matches = _run_inserts_and_lookups(
        catalog, workspace, catalog.customer_loads()
    )
    row_count, batch_count = inserts.agg(
        total("affected_rows"), total("batches")
    ).first()
    print(
        f"inserted {row_count} rows in {batch_count} batches and found {matches.count()} products"
    )
    return matches


def operation_event_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all inserts and lookups with metrics enabled and return one timed event per call.

    Each insert has its own batch size and may be rolled back by its caller. Events contain no
    customers, schemas or row values. They are aggregated into the ``timers`` and ``counters``
    reports.
    """
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    _run_inserts_and_lookups(
        catalog, workspace, catalog.customer_loads("batch_size", "rolled_back")
    )
    events = workspace.operation_log().table.read()
    workspace.report("timers", metrics.aggregate_timers(events))
    workspace.report("counters", metrics.aggregate_counters(events))
    metric_columns = ["row_count", "batches", "finished_at", "duration_us"]
    return events.select("event_id", "operation", "call_id", "outcome", *metric_columns)


def _run_inserts_and_lookups(
    catalog: Catalog, workspace: Workspace, calls: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Run the insert ``calls``, then all lookups. Return the insert outcomes and matched rows."""
    table = _seed_table_with_origin(
        catalog, workspace, copied="stored", loaded="imported"
    )
    log = workspace.operation_log()
    inserts = loads.insert_loads(
        calls, catalog.items(), BASIC_PRODUCT, table, workspace, log=log
    )

    start_time = metrics.clock()
    lookups = Lookups(
        catalog.keys(), ["sku"], table.read(), workspace, catalog.customer_lookups()
    )
    output_columns = ["lookup_id", SCHEMA, "origin", "id", "sku", "price"]
    matches = workspace.report("found", lookups.found().select(output_columns))
    outcomes = lookups.outcomes(matches).select("lookup_id", "refusal", "row_count")
    log.record_calls(metrics.LOOKUP, start_time, outcomes)
    return inserts, matches


def _seed_product_table(
    catalog: Catalog, workspace: Workspace, extra_columns: str, **options
) -> TargetTable:
    """Return the product table, seeding it with the existing products on the first run."""
    columns = build_target_columns(f"{SCHEMA} string, {extra_columns}", BASIC_PRODUCT)
    table = workspace.table("product", columns, **options)
    table.append(catalog.basic_products(), label=INITIAL_COPY)
    return table


def _seed_table_with_origin(
    catalog: Catalog, workspace: Workspace, *, copied: str, loaded: str
) -> TargetTable:
    """Seed a per-schema table whose ``origin`` column distinguishes seed rows from later loads."""
    columns = build_target_columns("origin string", BASIC_PRODUCT)
    table = workspace.table(
        "product", columns, per_schema=True, defaults={"origin": loaded}
    )
    table.append(
        catalog.basic_products().withColumn("origin", F.lit(copied)), label=INITIAL_COPY
    )
    return table


def _get_valid_items(
    catalog: Catalog, workspace: Workspace, required: Sequence[str] = ()
) -> DataFrame:
    items = catalog.usable_items(workspace, required)
    return BASIC_PRODUCT.project(items, "product", keep=[SCHEMA, "item_id"])
