"""Prebuilt batch jobs for a multi-tenant product catalog with one schema per customer.

Each job takes a SparkSession and ``data_dir``, the input table directory (see `sources.tables`), and
returns a DataFrame. Jobs that write rows or reports also take ``out_dir`` (see
`sources.workspace.Workspace`). Where a job can be expressed in SQL, ``sql/<job>.sql`` holds a DuckDB
reference query that the tests compare the job's output against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def expected_sql(job: Callable) -> str:
    """Return the reference SQL query that defines the expected output of ``job``."""
    return (
        Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    ).read_text("utf-8")
