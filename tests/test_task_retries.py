"""Tests that retrying a task that fails after processing never loses or duplicates rows or files."""

from __future__ import annotations

from bulkframe.plans import copy_csv, imports
from tests.dying_tasks import run_with_task_failures
from tests.helpers import rows_of


def test_task_retries_do_not_change_import_or_export_results(spark, odd_dir):
    jobs = [imports.import_for_customers, copy_csv.copy_export_manifest]
    assert run_with_task_failures(jobs, odd_dir) == [
        rows_of(job(spark, odd_dir)) for job in jobs
    ]
