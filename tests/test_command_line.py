"""Tests for listing jobs and running them with options from the CLI."""

from __future__ import annotations

import pytest

from bulkframe import Workspace
from bulkframe.__main__ import main
from bulkframe.registry import discover_jobs
from tests.helpers import rows_of


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(discover_jobs())


def test_run_applies_job_options_and_writes_result(spark, odd_dir, tmp_path):
    options = [
        "--out",
        str(tmp_path),
        "--column",
        "target_schema",
        "--keys",
        "old",
        "SHOP",
    ]
    main(["run", "lookup_in_list", odd_dir, *options])
    result_df = Workspace(spark, tmp_path).latest_report("result")
    assert set(rows_of(result_df, "target_schema")) == {("old",), ("SHOP",)}
