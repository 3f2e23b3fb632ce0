"""Job output directory for target tables, reports and exported files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bulkframe.operators.metrics import EVENT_COLUMNS, OperationLog
from bulkframe.sources.folders import Folder, save, scratch_folder, unique_name
from bulkframe.sources.target_table import TargetTable

log = logging.getLogger("bulkframe")


class Workspace:
    """One run of a job in ``root``, or in a new folder below ``spark.checkpoint.dir``.

    Tables and stream checkpoints carry over to the next run in the same folder. Reports and
    exported files belong to one run, so no run overwrites those of another::

        <root>/tables/<name>/
        <root>/checkpoints/<name>/
        <root>/reports/<name>/<run>/
        <root>/files/<name>/<run>/
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(
            root or f"{scratch_folder(spark, 'jobs')}/{unique_name()}"
        ).rstrip("/")

    def table(self, name: str, columns: StructType | str, **options) -> TargetTable:
        """Return the named target table, passing ``options`` through to `TargetTable`."""
        return TargetTable(self.spark, f"{self.root}/tables/{name}", columns, **options)

    def operation_log(self) -> OperationLog:
        """Return the workspace's operation log, backed by the ``operation_events`` table."""
        return OperationLog(self.table("operation_events", EVENT_COLUMNS))

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named streaming query."""
        return f"{self.root}/checkpoints/{name}"

    def files(self, name: str) -> str:
        """Return a new directory path for this run's exported files."""
        return self._next_run(f"{self.root}/files/{name}")

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report as a Parquet table, since it may be as large as the input."""
        path = self._next_run(f"{self.root}/reports/{name}")
        saved_df = save(df, path)
        if log.isEnabledFor(logging.INFO):
            log.info("%s: %d rows in %s", name, saved_df.count(), path)
        return saved_df

    def latest_report(self, name: str) -> DataFrame:
        """Read the most recent report written under ``name``."""
        parent = f"{self.root}/reports/{name}"
        return self.spark.read.parquet(
            f"{parent}/{Folder(self.spark, parent).names()[-1]}"
        )

    def _next_run(self, parent: str) -> str:
        return f"{parent}/{len(Folder(self.spark, parent).names()) + 1:06d}-{unique_name()}"
