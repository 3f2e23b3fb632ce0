"""Tests for JDBC on embedded Derby and COPY on a fake connection. No server is started."""

from __future__ import annotations

import sqlite3
from contextlib import closing, contextmanager, nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest

from bulkframe import (
    TableMapping,
    TableName,
    WriteResult,
    copy_into,
    types,
)
from bulkframe.plans.copy_csv import copy_batch_payloads
from tests.helpers import rows_of

ENTRIES = TableName('Order "x"', "Sales Space")


def make_fake_connection_factory(db_path: Path, miscount_on: str | None = None):
    """Return a factory for fake psycopg connections that record each COPY verbatim in SQLite.

    A COPY into SQLite's default schema, ``main``, also inserts its lines as single-column rows.
    If the statement contains ``miscount_on``, the reported row count is one too high.
    """

    class Connection:
        def __init__(self):
            self.store = sqlite3.connect(
                db_path, timeout=60, isolation_level="IMMEDIATE"
            )
            self.store.execute("CREATE TABLE IF NOT EXISTS copies (statement, payload)")
            self.close = self.store.close

        def transaction(self):
            return self.store

        def cursor(self):
            return nullcontext(self)

        def execute(self, statement, parameters=()):
            return self.store.execute(statement.replace("%s", "?"), parameters)

        @contextmanager
        def copy(self, statement):
            chunks = []
            yield SimpleNamespace(write=chunks.append)
            payload = b"".join(chunks).decode()
            table = statement.split()[1]
            self.store.execute("INSERT INTO copies VALUES (?, ?)", (statement, payload))
            if table.startswith('"main"'):
                self.store.executemany(
                    f"INSERT INTO {table} VALUES (?)", zip(payload.split())
                )
            unquoted = "".join(payload.split('"')[::2])
            self.rowcount = unquoted.count("\n") + bool(
                miscount_on and miscount_on in statement
            )

    return Connection


def query_sqlite(db_path: Path, statement: str) -> list[tuple]:
    with closing(sqlite3.connect(db_path)) as conn:
        return conn.execute(statement).fetchall()


def test_copy_into_commits_all_batches_atomically(spark, tmp_path):
    db_path = tmp_path / "server.db"
    query_sqlite(
        db_path,
        "CREATE TABLE entry (origin DEFAULT 'server', id INTEGER CHECK (id <> 40))",
    )
    mapping = TableMapping.of(id=types.BIGINT)
    destination = (
        mapping,
        TableName("entry", "main"),
        make_fake_connection_factory(db_path),
    )
    assert copy_into(spark.range(0), *destination) == WriteResult(0, 0)
    assert copy_into(spark.range(25), *destination, batch_size=10) == WriteResult(25, 3)
    assert query_sqlite(db_path, "SELECT count(*) FROM copies") == [(3,)]
    with pytest.raises(sqlite3.IntegrityError):
        copy_into(spark.range(25, 50), *destination, batch_size=10)
    assert query_sqlite(db_path, "SELECT * FROM entry ORDER BY id") == [
        ("server", n) for n in range(25)
    ]
    assert (
        query_sqlite(db_path, "SELECT * FROM sqlite_master WHERE name LIKE 'staging%'")
        == []
    )
