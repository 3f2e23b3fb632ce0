"""Stream COPY CSV batches from the executors directly into a PostgreSQL server."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, nullcontext
from functools import partial
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulkframe.errors import BulkError, VerificationError, verify_count
from bulkframe.functions.columns import validate_column_names
from bulkframe.operators.loads import WriteResult
from bulkframe.operators.mapping import TableMapping
from bulkframe.operators.positions import (
    DEFAULT_BATCH_SIZE,
    validate_batch_size,
    assign_batches,
)
from bulkframe.operators.routing import TableName
from bulkframe.sources.folders import save, temporary_steps
from bulkframe.sources.jdbc import quoted, quoted_list
from bulkframe.sources.target_table import SCHEMA
from bulkframe.sources.task_files import encode_lines, iter_key_groups

# Factory for psycopg 3-compatible connections with autocommit disabled.
Connect = Callable[[], Any]

# COPY options matching the CSV dialect of `functions.framing`.
COPY_OPTIONS = r"FORMAT csv, NULL E'\\N', ENCODING 'UTF8'"

RECEIPTS = "bulkframe_receipts"
_CREATE_RECEIPTS = f"""
    CREATE TABLE IF NOT EXISTS {RECEIPTS} (
        run text, batch text, content text, attempt text, PRIMARY KEY (run, batch))"""
_CLAIM_BATCH = (
    f"INSERT INTO {RECEIPTS} (run, batch) VALUES (%s, %s) ON CONFLICT DO NOTHING"
)
_CONFIRM_BATCH = f"""
    UPDATE {RECEIPTS} SET content = %s, attempt = %s
    WHERE run = %s AND batch = %s AND (content IS NULL OR content = %s)"""
_SELECT_UNCONFIRMED = (
    f"SELECT batch FROM {RECEIPTS} WHERE run = %s AND attempt <> %s LIMIT 1"
)


def connect_to(dsn: str) -> Connect:
    """Return a connection factory for ``dsn``. Requires ``psycopg`` on every executor."""
    try:
        import psycopg
    except ImportError as error:
        raise BulkError("loading into PostgreSQL needs the package psycopg") from error
    return partial(psycopg.connect, dsn)


def copy_statement(schema: Column, table: str, columns: Sequence[str]) -> Column:
    """Build the COPY statement for ``columns`` of ``table`` in ``schema``, quoting identifiers."""
    validate_column_names(columns, "a COPY")
    suffix = (
        f".{quoted(table)} ({quoted_list(columns)}) FROM STDIN WITH ({COPY_OPTIONS})"
    )
    return F.concat(
        F.lit('COPY "'), F.replace(schema, F.lit('"'), F.lit('""')), F.lit(f'"{suffix}')
    )


@temporary_steps()
def copy_into(
    rows: DataFrame,
    mapping: TableMapping,
    target: TableName,
    connect: Connect,
    batch_size: int = DEFAULT_BATCH_SIZE,
    connections: int = 8,
) -> WriteResult:
    """Load the mapped rows into ``target`` atomically. Unmapped columns get the table's defaults.

    Executors cannot share a transaction, so they copy into a staging table, and a single statement
    then inserts its rows into the target.
    """
    validate_batch_size(batch_size)
    schema = target.schema_for(None)
    run_id = uuid.uuid4().hex
    lines = mapping.project(rows).select(mapping.record().alias("line"))
    # Materialize the IDs first so that a retried task assigns the same rows to the same batches.
    with mapping.hiding_values(rows):
        lines_with_id = save(
            lines.withColumn("line_id", F.monotonically_increasing_id())
        )
    result = WriteResult.of(lines_with_id.count(), batch_size)
    if not result.affected_rows:
        return result
    batches = assign_batches(lines_with_id, "line_id", batch_size).withColumn(
        SCHEMA, F.lit(schema)
    )

    columns_sql = quoted_list(mapping.names)
    staging = TableName(f"staging_{run_id}", schema)
    target_sql = quoted(TableName(target.table, schema))
    staging_sql = quoted(staging)
    _execute(
        connect,
        f"CREATE TABLE {staging_sql} AS SELECT {columns_sql} FROM {target_sql} WHERE false",
    )
    try:
        copy_batches(
            batches,
            ["batch_no"],
            staging.table,
            mapping.names,
            connect,
            run_id,
            connections,
        )
        insert_sql = f"INSERT INTO {target_sql} ({columns_sql}) SELECT {columns_sql} FROM {staging_sql}"
        _execute(connect, insert_sql, expected_rows=result.affected_rows)
    finally:
        _execute(connect, f"DROP TABLE {staging_sql}")
    return result


def copy_batches(
    lines_df: DataFrame,
    batch_keys: Sequence[str],
    table: str,
    columns: Sequence[str],
    connect: Connect,
    run_id: str,
    connections: int = 8,
) -> DataFrame:
    """Stream each ``line`` to ``table`` in its ``target_schema`` and return per-batch results.

    ``batch_keys`` are the columns that identify a batch, whose lines are sent in ``position``
    order. Each batch is one transaction. If the server reports a different row count, the
    transaction is rolled back and the job fails.

    The same transaction records a receipt with the batch's row count and digest in `RECEIPTS`.
    This makes the load idempotent: task retries and later calls with the same ``run_id`` skip
    batches that have a receipt. A later call first verifies its batches against the receipts. If a
    loaded batch has changed or is missing, it raises `VerificationError` before sending anything,
    so the reported rows always match the stored rows.

    Batches are sent in parallel, in no particular order. The result contains the ``batch_keys``
    columns, ``target_schema``, ``row_count`` and ``skipped``.
    """
    _execute(connect, _CREATE_RECEIPTS)
    key_columns = [*batch_keys, SCHEMA]
    attempt_id = uuid.uuid4().hex

    def copy_batch(
        connection: Any,
        batch_id: str,
        chunks: Iterator[pa.RecordBatch],
        verify_only: bool,
    ) -> pa.RecordBatch:
        first_chunk = next(chunks)
        row_count = 0
        digest = hashlib.sha256()
        statement = first_chunk["_statement"][0].as_py()
        digest.update(statement.encode())
        with connection.transaction(), connection.cursor() as cursor:
            is_new = (
                not verify_only
                and cursor.execute(_CLAIM_BATCH, (run_id, batch_id)).rowcount == 1
            )
            with cursor.copy(statement) if is_new else nullcontext() as stream:
                for chunk in chain([first_chunk], chunks):
                    content, row_count = encode_lines(chunk["line"]), row_count + len(
                        chunk
                    )
                    digest.update(content)
                    if is_new:
                        stream.write(content)
            if is_new and cursor.rowcount != row_count:
                raise RuntimeError(
                    f"batch {batch_id}: sent {row_count} rows, stored {cursor.rowcount}"
                )
            receipt = f"{row_count} {digest.hexdigest()}"
            confirmed = cursor.execute(
                _CONFIRM_BATCH, (receipt, attempt_id, run_id, batch_id, receipt)
            ).rowcount
            if not (confirmed or verify_only):
                raise RuntimeError(
                    f"batch {batch_id} differs from what an earlier attempt stored"
                )
        result = (
            first_chunk[:1]
            .select(key_columns)
            .append_column("row_count", pa.array([row_count]))
        )
        return result.append_column("skipped", pa.array([not is_new]))

    def copy_partition(
        chunks: Iterator[pa.RecordBatch], verify_only: bool
    ) -> Iterator[pa.RecordBatch]:
        with closing(connect()) as connection:
            for batch_id, batch_chunks in iter_key_groups(chunks, "_name"):
                yield copy_batch(connection, batch_id, batch_chunks, verify_only)

    sorted_df = lines_df.repartition(connections, *batch_keys).sortWithinPartitions(
        *batch_keys, "position"
    )
    payload_df = sorted_df.select(
        *key_columns,
        "line",
        F.concat_ws("/", *batch_keys).alias("_name"),
        copy_statement(F.col(SCHEMA), table, columns).alias("_statement"),
    )
    result_schema = (
        lines_df.select(key_columns)
        .schema.add("row_count", "long")
        .add("skipped", "boolean")
    )
    if _find_unconfirmed_batch(connect, run_id, attempt_id):
        payload_df.mapInArrow(
            partial(copy_partition, verify_only=True), result_schema
        ).count()
        if unconfirmed := _find_unconfirmed_batch(connect, run_id, attempt_id):
            raise VerificationError(
                f"batch {unconfirmed[0]} was stored, but has changed or is gone"
            )
    return save(
        payload_df.mapInArrow(partial(copy_partition, verify_only=False), result_schema)
    )


def _find_unconfirmed_batch(
    connect: Connect, run_id: str, attempt_id: str
) -> tuple[str] | None:
    with closing(connect()) as connection:
        return connection.execute(_SELECT_UNCONFIRMED, (run_id, attempt_id)).fetchone()


def _execute(
    connect: Connect, statement: str, expected_rows: int | None = None
) -> None:
    """Execute a statement in its own transaction, rolling back on an ``expected_rows`` mismatch."""
    with closing(connect()) as connection, connection.transaction():
        affected_rows = connection.execute(statement).rowcount
        if expected_rows is not None:
            verify_count("rows the server stored", expected_rows, affected_rows)
