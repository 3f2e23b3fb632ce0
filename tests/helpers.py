"""Helpers for comparing DataFrames with SQL results and expected rows."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def sql_rows(sql: str, data_dir: Path | str) -> list[tuple]:
    """Return the result of `run_sql` as tuples."""
    return _to_tuples(run_sql(sql, data_dir))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    return sorted(
        _to_tuples((df.select(*columns) if columns else df).toArrow()), key=_sort_key
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that columns and rows match, including duplicates, with a tolerance for floats."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    actual_rows = rows_of(df)
    expected_rows = sorted(_to_tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} != {len(expected_rows)}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def exchanges(df: DataFrame) -> list[tuple[str, set[str]]]:
    """Return each ``Exchange`` and ``BroadcastExchange`` in the plan with its input columns."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    matches = re.findall(
        r"^\(\d+\) (\w*Exchange)\s*\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    return [
        (node_type, set(re.findall(r"(\w+)#", columns)))
        for node_type, columns in matches
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _normalize_value(value: object) -> object:
    is_tz_aware = isinstance(value, datetime) and value.tzinfo is not None
    return value.astimezone(UTC) if is_tz_aware else value


def _sort_key(row: tuple) -> list[tuple]:
    return [(v is not None, repr(v) if isinstance(v, (dict, list)) else v) for v in row]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
