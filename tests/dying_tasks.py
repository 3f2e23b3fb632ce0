"""Run jobs in a session in which every task that writes dies once, after doing all its work."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter

from bulkframe.session import build_session
from tests.helpers import rows_of

Job = Callable[..., DataFrame]


def run_with_task_failures(jobs: Sequence[Job], data_dir: str) -> list[list[tuple]]:
    """The `rows_of` each job. A session that retries tasks needs a process of its own."""
    with ProcessPoolExecutor(1, mp_context=get_context("spawn")) as process:
        return process.submit(_run, jobs, data_dir).result()


def _run(jobs: Sequence[Job], data_dir: str) -> list[list[tuple]]:
    with build_session("local[3,2]", {"spark.sql.shuffle.partitions": "3"}) as spark:
        spark.sparkContext.setLogLevel("OFF")
        retries = spark.sparkContext.accumulator(0)

        def die_once(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError
            retries.add(1)

        def dying_writer(rows: DataFrame) -> DataFrameWriter:
            return DataFrameWriter(rows.mapInArrow(die_once, rows.schema))

        type(spark.range(0)).write = property(dying_writer)
        results = []
        for job in jobs:
            before = retries.value
            results.append(rows_of(job(spark, data_dir)))
            assert retries.value > before, f"no task of {job.__name__} died"
        return results
