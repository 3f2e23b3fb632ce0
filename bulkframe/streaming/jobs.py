"""Prebuilt streaming jobs for the product catalog.

Each job processes the available input in micro-batches and returns its output table. Rerunning
with the same ``out_dir``, after a crash or on a schedule, resumes from the checkpoint. Results are
independent of micro-batch boundaries and arrival order, and late rows are never dropped.
Deduplication keys are kept in Spark's state store, so micro-batches do not scan earlier output.
Each insert or lookup micro-batch logs one event to the ``operation_events`` table. Small output
directories are compacted as they accumulate, so read cost scales with table size, not table age.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.functions import types
from bulkframe.operators import copy_csv, metrics, routing
from bulkframe.operators.joins import skew_join
from bulkframe.operators.loads import LOADED, WriteResult
from bulkframe.operators.lookup import Lookups, find_rows
from bulkframe.operators.mapping import TableMapping
from bulkframe.operators.positions import DEFAULT_BATCH_SIZE
from bulkframe.plans.catalog import (
    BASIC_PRODUCT,
    BUSINESS_KEY,
    LEDGER_ENTRY,
    PRODUCT,
    SHIPPED_PRODUCT,
    Catalog,
    to_item_feed,
    to_key_feed,
    build_target_columns,
)
from bulkframe.sources.commit_log import Commit
from bulkframe.sources.folders import rebalance_for_write, save
from bulkframe.sources.tables import read_table, table_path
from bulkframe.sources.target_table import SCHEMA, TargetTable
from bulkframe.sources.workspace import Workspace
from bulkframe.streaming.units import catch_up, stream_parquet

LEDGER_TEXT = TableMapping.of(**dict.fromkeys(LEDGER_ENTRY.names, types.TEXT))

# Number of small directories in a target schema that triggers compaction.
COMPACT_FROM_FOLDERS = 16

_ITEM_IDS = "item_id bigint, load_id bigint"
_SECONDS_PER_DAY = 86_400


def stream_import_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append incoming items to one table, recording row and batch counts in each commit."""
    workspace = Workspace(spark, out_dir)
    table = workspace.table("product", build_target_columns(_ITEM_IDS, SHIPPED_PRODUCT))
    null_items = workspace.table("null_items", _ITEM_IDS)

    def load_batch(batch_df: DataFrame, label: str) -> Commit:
        _quarantine_rows(null_items, batch_df.where("null_item"), label)
        if existing_commit := table.committed(label):
            return existing_commit
        staged_write = table.stage(
            batch_df.where(~F.col("null_item")).drop("null_item")
        )
        result = WriteResult.of(staged_write.row_count, DEFAULT_BATCH_SIZE)
        return table.commit([staged_write], label=label, details=vars(result))

    items = _read_item_stream(workspace, data_dir, SHIPPED_PRODUCT)
    _run_observed_stream(
        workspace, "import", items, metrics.INSERT, load_batch, [table, null_items]
    )
    return table.read()


def stream_import_for_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route incoming items to their customers' schemas and quarantine unroutable items."""
    workspace = Workspace(spark, out_dir)
    routes = Catalog(spark, data_dir).load_routes()
    table = workspace.table(
        "product", build_target_columns(_ITEM_IDS, BASIC_PRODUCT), per_schema=True
    )
    quarantine = workspace.table(
        "quarantine",
        build_target_columns(f"{_ITEM_IDS}, refusal string", BASIC_PRODUCT),
    )

    def route_batch(batch_df: DataFrame, label: str) -> Commit:
        routed_df = routing.route_rows(to_item_feed(batch_df), routes)
        routed_df = routing.mark_rejected(
            routed_df, "null_item", F.col("null_item")
        ).drop("null_item")
        _quarantine_rows(quarantine, routing.refused(routed_df), label)
        return table.append(routing.filter_accepted(routed_df), label=label)

    items = _read_item_stream(workspace, data_dir, BASIC_PRODUCT)
    _run_observed_stream(
        workspace, "route", items, metrics.INSERT, route_batch, [table, quarantine]
    )
    combined_df = table.read().unionByName(quarantine.read(), allowMissingColumns=True)
    disposition = F.coalesce("refusal", F.lit(LOADED)).alias("disposition")
    return combined_df.select("item_id", "load_id", disposition, SCHEMA, "sku", "price")


def stream_safe_retry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert each SKU into its schema idempotently, ignoring resent and replayed items."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    routes = routing.filter_accepted(catalog.load_routes())
    existing_keys = catalog.table("products").select(*BUSINESS_KEY)
    mapping = PRODUCT.only("sku", "id", "price")
    table = workspace.table(
        "product", build_target_columns(f"{SCHEMA} string, item_id bigint", mapping)
    )

    def insert_new_items(batch_df: DataFrame, label: str) -> Commit:
        matched_keys = find_rows(existing_keys, batch_df, BUSINESS_KEY).distinct()
        return table.append(
            batch_df.join(matched_keys, list(BUSINESS_KEY), "left_anti"), label=label
        )

    items_with_sku = _read_item_stream(workspace, data_dir, mapping).where(
        F.col("sku").isNotNull()
    )
    items = to_item_feed(items_with_sku).of(routes).rows.select(table.columns.names)
    _run_observed_stream(
        workspace,
        "insert_new",
        items,
        metrics.INSERT,
        insert_new_items,
        [table],
        BUSINESS_KEY,
    )
    return table.read().select(*BUSINESS_KEY, "item_id", "id", "price")


def stream_filter_by_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep incoming items whose SKU is in a large key set, which is validated up front."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    mapping = PRODUCT.only("sku", "name", "price")
    table = workspace.table("matches", build_target_columns(_ITEM_IDS, mapping))
    items = _read_item_stream(workspace, data_dir, mapping).drop("null_item")
    filter_keys = save(Lookups(catalog.keys(), ["sku"], items, workspace).key_set)

    def append_matches(batch_df: DataFrame, label: str) -> Commit:
        return table.append(find_rows(batch_df, filter_keys, ["sku"]), label=label)

    _run_observed_stream(
        workspace, "filter", items, metrics.LOOKUP, append_matches, [table]
    )
    return table.read()


def stream_key_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join incoming lookup keys to products, returning each matching product once per lookup."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    routes = save(catalog.customer_lookups())
    products = catalog.table("products")
    id_columns = f"lookup_id bigint, row_id bigint, {SCHEMA} string"
    table = workspace.table(
        "found", build_target_columns(id_columns, PRODUCT.only("sku", "name", "price"))
    )
    quarantine = workspace.table(
        "keys_set_aside", "key_id bigint, lookup_id bigint, refusal string"
    )

    def look_up_batch(batch_df: DataFrame, label: str) -> Commit:
        _quarantine_rows(quarantine, routing.refused(batch_df), label)
        matches = skew_join(routing.filter_accepted(batch_df), products, BUSINESS_KEY)
        return table.append(matches.select(table.columns.names), label=label)

    keys = _read_table_stream(
        workspace, data_dir, "lookup_keys", "key_id", "lookup_id", "sku"
    )
    keys = routing.route_rows(to_key_feed(keys), routes)
    keys = routing.mark_rejected(keys, "null_key", F.col("sku").isNull())
    # Deduplicate valid keys within each lookup, and rejected keys by key_id.
    keys = keys.withColumn(
        "key_id", F.when(F.col("refusal").isNotNull(), F.col("key_id"))
    )
    dedup_columns = ["lookup_id", "sku", "key_id"]
    _run_observed_stream(
        workspace,
        "answer",
        keys,
        metrics.LOOKUP,
        look_up_batch,
        [table, quarantine],
        once_per=dedup_columns,
    )
    return table.read()


def stream_copy_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage incoming COPY CSV files as text, loading each file atomically and only once."""
    workspace = Workspace(spark, out_dir)
    columns = build_target_columns("file_id bigint, record_no bigint", LEDGER_TEXT)
    table = workspace.table("staging", columns)
    quarantine = workspace.table(
        "quarantine", f"file_id bigint, {copy_csv.QUARANTINE_SCHEMA}"
    )

    def stage_batch(batch_df: DataFrame, label: str) -> Commit:
        records = copy_csv.split_and_repartition(batch_df)
        return copy_csv.import_files(
            records, LEDGER_TEXT, table, quarantine, label=label
        )

    files = _read_table_stream(
        workspace, data_dir, "copy_files", "file_id", "declared_rows", "content"
    )
    _run_observed_stream(
        workspace,
        "stage",
        files,
        metrics.INSERT,
        stage_batch,
        [table, quarantine],
        ["file_id"],
    )
    return table.read()


def stream_operation_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate deduplicated events into hourly timers and counters by event time.

    The metrics are partitioned by day, and each micro-batch overwrites only affected partitions.
    """
    workspace = Workspace(spark, out_dir)
    required_columns = [
        "event_id",
        "operation",
        "error_class",
        "finished_at",
        "duration_us",
    ]
    events = _read_table_stream(
        workspace,
        data_dir,
        "operation_events",
        *required_columns,
        "row_count",
        "batches",
    )
    schema = metrics.hourly_meters(events).schema
    metrics_table = workspace.table("hourly_meters", schema, divided_by="day")
    day = F.floor(F.unix_seconds("hour_start") / _SECONDS_PER_DAY).cast("string")

    def update_metrics(batch_df: DataFrame, label: str) -> None:
        batch_metrics = metrics.hourly_meters(batch_df)
        existing_metrics = metrics_table.read_schemas(
            row[0] for row in batch_metrics.select(day).distinct().collect()
        )
        merged_metrics = metrics.merge_meters(
            existing_metrics.drop("day"), batch_metrics
        )
        metrics_table.replace_schemas(
            merged_metrics.withColumn("day", day), label=label
        )

    catch_up(
        events, workspace.checkpoint("count"), update_metrics, once_per=["event_id"]
    )
    return metrics_table.read().drop("day")


def _run_observed_stream(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    operation: str,
    handler: Callable[[DataFrame, str], Commit],
    output_tables: Sequence[TargetTable],
    once_per: Sequence[str] = (),
) -> None:
    """Run `catch_up` from checkpoint ``name``, logging each micro-batch as one operation.

    ``output_tables`` are compacted between micro-batches.
    """
    log = workspace.operation_log()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with log.observe(operation) as observation:
            observation.row_count = handler(batch_df, label).row_count
            if operation == metrics.INSERT:
                observation.batches = WriteResult.of(
                    observation.row_count, DEFAULT_BATCH_SIZE
                ).batches
        for table in (*output_tables, log.table):
            table.compact(COMPACT_FROM_FOLDERS)

    try:
        catch_up(stream, workspace.checkpoint(name), process_batch, once_per=once_per)
    finally:
        log.flush()


def _quarantine_rows(table: TargetTable, rows: DataFrame, label: str) -> None:
    table.append(rebalance_for_write(rows.select(table.columns.names)), label=label)


def _read_table_stream(
    workspace: Workspace, data_dir: str, name: str, *columns: Column | str
) -> DataFrame:
    """Stream an input table, reading only the given ``columns``."""
    schema = read_table(workspace.spark, data_dir, name).select(*columns).schema
    return stream_parquet(workspace, table_path(data_dir, name), schema)


def _read_item_stream(
    workspace: Workspace, data_dir: str, mapping: TableMapping
) -> DataFrame:
    """Stream the product feed as mapped rows, flagging null products in ``null_item``."""
    field_paths = dict.fromkeys(
        f"product.{column.path[0]}" for column in mapping.columns
    )
    product = F.struct(*field_paths).alias("product")
    feed = to_item_feed(
        _read_table_stream(
            workspace, data_dir, "product_feed", "item_id", "load_id", product
        )
    )
    values = mapping.values(feed.rows, feed.item)
    return feed.select(*values, feed.null_item.alias("null_item")).rows
