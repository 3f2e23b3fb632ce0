"""SparkSession setup for the CLI, tests and benchmarks."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only improve performance and reduce console output; they do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("bulkframe").config(map=SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config("spark.sql.shuffle.partitions", os.cpu_count() or 1)
    return builder.config(map=dict(settings or {})).getOrCreate()
