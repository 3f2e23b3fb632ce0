"""DataFrame size estimates from query plan statistics, without running a job.

Estimates are only used to choose between equivalent execution strategies and never affect results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_BYTES_PER_TASK = 128 * 1024 * 1024


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for ``df`` from the default parallelism and total input size."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return max(
        df.sparkSession.sparkContext.defaultParallelism, input_bytes // _BYTES_PER_TASK
    )
