"""Jobs that export and import the COPY CSV format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.functions.columns import total
from bulkframe.operators import copy_csv, loads
from bulkframe.operators.copy_blocks import split_blocks
from bulkframe.operators.derive import derive_mapping
from bulkframe.operators.lookup import null_key_errors
from bulkframe.operators.mapping import TableMapping
from bulkframe.operators.positions import (
    DEFAULT_BATCH_SIZE,
    assign_batches,
    number_rows,
)
from bulkframe.plans.catalog import (
    DUMPED_PRODUCT,
    LEDGER_ENTRY,
    PRODUCT,
    SHIPPED_PRODUCT,
    Catalog,
    build_target_columns,
)
from bulkframe.sources import copy_files
from bulkframe.sources.workspace import Workspace

EXPORTED_PRODUCT = PRODUCT.only("id", "sku", "name", "price", "created_at")

_SCALAR_COLUMNS = (
    *("record_id", "remark", "grade", "bay", "lane", "units", "meter", "fee", "mass"),
    *(
        "humidity",
        "reading",
        "passed",
        "signature",
        "due_date",
        "local_at",
        "checked_at",
    ),
)


def copy_export_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Export the feed in input order, one file per batch, and return each line and its position."""
    batches, _ = _export_feed(
        Catalog(spark, data_dir), Workspace(spark, out_dir), batch_size
    )
    return batches.select(
        F.col("position").alias("item_position"), "batch_no", "item_id", "line"
    )


def copy_export_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = 10_000,
) -> DataFrame:
    """Export the feed, verify each batch file and return a manifest to ship with the files.

    Fails with the batch number if a file does not contain the expected records in order.
    """
    lines, folder = _export_feed(
        Catalog(spark, data_dir), Workspace(spark, out_dir), batch_size
    )
    record_no = (F.col("position") - 1) % batch_size + 1
    records = lines.select(
        "batch_no", record_no.alias("record_no"), F.col("line").alias("record")
    )
    manifest = copy_csv.verify_batches(
        records, copy_files.read_batch_files(spark, folder)
    )
    return manifest.withColumn(
        "file_name", copy_files.batch_file_name(F.col("batch_no"))
    )


def copy_batch_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the exact COPY payload for each batch of each load, with row and byte counts."""
    catalog = Catalog(spark, data_dir)
    calls = catalog.table("load_calls").select("load_id", "batch_size")
    lines = build_load_lines(catalog, calls, SHIPPED_PRODUCT, Workspace(spark, out_dir))
    payloads = copy_csv.build_batch_payloads(lines, ["load_id", "batch_no"])
    payload_bytes = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    return payloads.select("load_id", "batch_no", "row_count", payload_bytes, "payload")


def copy_export_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each lookup's (sku, name) keys as staging records, in input order."""
    workspace = Workspace(spark, out_dir)
    keys = Catalog(spark, data_dir).keys()
    key_mapping = PRODUCT.only("sku", "name")
    rejected_df = workspace.report("lookups", null_key_errors(keys, key_mapping.names))
    expected_rows = keys.rows.count() - rejected_df.agg(total("staged_keys")).first()[0]

    lines = keys.without(rejected_df).select(key_mapping.record().alias("line")).rows
    numbered_df = number_rows(lines, "key_id", ["lookup_id"])
    records = numbered_df.select(
        "lookup_id", F.col("position").alias("key_position"), "line"
    )
    table = workspace.table("staged_keys", records.schema)
    return table.read_commit(table.append(records, expected_rows=expected_rows))


def copy_import_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import each delivered ledger file atomically and return the typed table."""
    records = _read_delivered_records(spark, data_dir)
    return _import_records(records, "ledger", LEDGER_ENTRY, Workspace(spark, out_dir))


def copy_import_folder(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Import each ledger file in ``folder`` atomically, regardless of its size."""
    records = copy_files.read_records(spark, folder)
    return _import_records(records, "ledger", LEDGER_ENTRY, Workspace(spark, out_dir))


def copy_import_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import each product dump atomically from its stored byte blocks.

    A dump may be far too large for a single task. Rejection reasons are written to the
    ``quarantine`` table.
    """
    blocks = Catalog(spark, data_dir).table("copy_dump_blocks")
    records = split_blocks(blocks.withColumnRenamed("dump_id", "file_id"))
    products = _import_records(
        records, "product", DUMPED_PRODUCT, Workspace(spark, out_dir)
    )
    return products.withColumnRenamed("file_id", "dump_id")


def copy_import_dump_file(
    spark: SparkSession, path: str, out_dir: str | None = None
) -> DataFrame:
    """Atomically import a product dump of any size from disk, using its path as the dump ID."""
    records = copy_files.read_records(spark, path)
    products = _import_records(
        records, "product", DUMPED_PRODUCT, Workspace(spark, out_dir)
    )
    return products.withColumnRenamed("file_id", "dump_id")


def copy_parse_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse files of any layout into records and string fields, and report malformed files."""
    raw_records = copy_csv.split_files(Catalog(spark, data_dir).table("copy_files"))
    malformed_df = raw_records.where(~F.col("well_formed")).select("file_id").distinct()
    Workspace(spark, out_dir).report("malformed_files", malformed_df)
    records = _read_delivered_records(spark, data_dir).dropna(subset=["record_no"])
    return copy_csv.with_fields(records).select("file_id", "record_no", "fields")


def copy_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's framing, field counts and declared row count. No content is shuffled."""
    records = copy_csv.split_files(Catalog(spark, data_dir).table("copy_files"))
    return copy_csv.audit_files(records, LEDGER_ENTRY, check_values=False).drop(
        "column_name"
    )


def copy_value_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field that is invalid for its ledger column, without exposing its value."""
    records = _read_delivered_records(spark, data_dir)
    return copy_csv.find_field_errors(records, LEDGER_ENTRY)


def copy_roundtrip_scalars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Losslessly round-trip a column of every scalar type through COPY CSV files."""
    df = Catalog(spark, data_dir).table("inspection_feed").select(*_SCALAR_COLUMNS)
    mapping = derive_mapping(df.schema)
    folder = Workspace(spark, out_dir).files("inspections")
    copy_files.write_copy_csv(df, mapping, folder)
    return copy_files.read_copy_csv(spark, folder, mapping)


def copy_roundtrip_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Losslessly round-trip long multiline documents through COPY CSV files."""
    df = Catalog(spark, data_dir).table("documents")
    mapping = derive_mapping(df.schema)
    folder = Workspace(spark, out_dir).files("documents")
    copy_files.write_copy_csv(df, mapping, folder, DEFAULT_BATCH_SIZE)
    record_bytes = (F.octet_length("record").cast("bigint") + 1).alias("record_bytes")
    return copy_files.read_copy_csv(spark, folder, mapping, keep=[record_bytes])


def copy_roundtrip_large_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dump the documents to a few large files and read each back with multiple tasks."""
    df = Catalog(spark, data_dir).table("documents")
    mapping = derive_mapping(df.schema)
    folder = Workspace(spark, out_dir).files("dump")
    copy_files.write_copy_csv(df, mapping, folder, records_per_file=None)
    records = copy_files.read_records(spark, folder, whole_file_bytes=0)
    return copy_csv.decode_records(records, mapping)


def build_load_lines(
    catalog: Catalog, calls: DataFrame, mapping: TableMapping, workspace: Workspace
) -> DataFrame:
    """Return the ``line``, ``position`` and ``batch_no`` of every item in the accepted loads."""
    feed = catalog.items()
    results = workspace.report("loads", loads.evaluate_loads(calls, feed, mapping))
    call_cols = [name for name in calls.columns if name != "refusal"]
    accepted_calls = results.where(F.col("outcome") == loads.OK).select(call_cols)
    items = feed.select(*mapping.values(feed.rows, feed.item))
    lines = items.select(mapping.record().alias("line")).of(accepted_calls).rows
    return assign_batches(lines, "item_id", F.col("batch_size"), ["load_id"])


def _export_feed(
    catalog: Catalog, workspace: Workspace, batch_size: int
) -> tuple[DataFrame, str]:
    feed = loads.drop_null_items(catalog.items(), workspace)
    items = EXPORTED_PRODUCT.project(feed.rows, feed.item, keep=["item_id"])
    lines = items.select("item_id", EXPORTED_PRODUCT.record().alias("line"))
    folder = workspace.files("products")
    return (
        copy_files.write_batch_files(
            assign_batches(lines, "item_id", batch_size), folder
        ),
        folder,
    )


def _read_delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the delivered files by ``file_id`` and split them into records."""
    files = Catalog(spark, data_dir).table("copy_files").drop("written_at")
    return copy_csv.split_and_repartition(files.dropDuplicates(["file_id"]))


def _import_records(
    records: DataFrame, name: str, mapping: TableMapping, workspace: Workspace
) -> DataFrame:
    id_ddl = f"file_id {records.schema['file_id'].dataType.simpleString()}"
    table = workspace.table(
        name, build_target_columns(f"{id_ddl}, record_no bigint", mapping)
    )
    quarantine = workspace.table(
        "quarantine", f"{id_ddl}, {copy_csv.QUARANTINE_SCHEMA}"
    )
    copy_csv.import_files(records, mapping, table, quarantine)
    return table.read()
