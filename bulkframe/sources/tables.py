"""Read the jobs' input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_RUNTIME_TARGET = "struct<schema_name: string, table_name: string>"

_PRODUCT = """struct<
    id: string, sku: string, category: string, name: string, price: decimal(19,2),
    status: string, priority: string,
    shipping: struct<city: string, geo: struct<latitude: double, longitude: double>>,
    maker: struct<id: string, name: string>,
    depot: struct<id: struct<region: string, local_no: int>, name: string>,
    tags: array<string>, note: string, created_at: timestamp>"""

SCHEMAS = {
    "tenant_routes": "customer string, target_schema string",
    "products": """
        row_id bigint, target_schema string, id string, sku string, category string, name string,
        price decimal(19,2), status string, priority int, shipping_city string,
        shipping_geo_latitude double, shipping_geo_longitude double, maker_id string,
        created_at timestamp""",
    "makers": "maker_id string, parent_id string, name string, city string",
    "load_calls": f"""
        load_id bigint, customer string, mapped_schema string, runtime_target {_RUNTIME_TARGET},
        batch_size int, rolled_back boolean, submitted_at timestamp""",
    "product_feed": f"item_id bigint, load_id bigint, sent_at timestamp, product {_PRODUCT}",
    "inspection_feed": """
        record_id bigint, upload_id bigint, id bigint, remark string, grade string, bay tinyint,
        lane smallint, units int, meter bigint, trace_no string, fee decimal(12,4),
        mass decimal(38,20), humidity float, reading double, passed boolean, device string,
        stage string, signature binary, due_date date, shift_nanos bigint, local_at timestamp_ntz,
        checked_at timestamp, offset_seconds int""",
    "lookup_calls": f"""
        lookup_id bigint, customer string, mapped_schema string, runtime_target {_RUNTIME_TARGET},
        submitted_at timestamp""",
    "lookup_keys": """
        key_id bigint, lookup_id bigint, sent_at timestamp, sku string, category string,
        name string, price_text string, maker_id string""",
    "copy_files": "file_id bigint, written_at timestamp, declared_rows bigint, content string",
    "copy_dump_blocks": "block_id bigint, dump_id bigint, content binary",
    "operation_events": """
        event_id bigint, finished_at timestamp, received_at timestamp, app_instance string,
        operation string, error_class string, sql_state string, duration_us bigint,
        row_count bigint, batches int""",
    "bench_files": """
        file_id bigint, file_name string, profile string, finished_at timestamp, content string""",
    "bench_results": """
        result_id bigint, campaign_id bigint, run_no int, suite string, contender string,
        input_size bigint, batch_size int, ms_per_op decimal(14,4), error_ms decimal(14,4),
        bytes_per_op bigint""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "orders": "o_orderkey bigint, o_orderpriority string",
    "lineitem": """
        l_orderkey bigint, l_linenumber int, l_partkey bigint, l_suppkey bigint,
        l_quantity double, l_extendedprice double""",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
