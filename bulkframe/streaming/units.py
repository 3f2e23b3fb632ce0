"""Process a stream in bounded micro-batches with exactly-once semantics across restarts.

Spark replays incomplete micro-batches. Each micro-batch has a label that is stable across replays,
and `TargetTable` skips writes whose label is already committed, which makes them idempotent.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from bulkframe.errors import VerificationError
from bulkframe.sources.folders import Folder, save, temporary_steps
from bulkframe.sources.workspace import Workspace

MicroBatchHandler = Callable[[DataFrame, str], object]

# Maximum micro-batch input size per core.
MICRO_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

# Deduplication keys never expire, so keep state on disk and upload only each micro-batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


def start_units(
    stream: DataFrame,
    checkpoint: str,
    handler: MicroBatchHandler,
    trigger_interval: str | None = None,
    *,
    once_per: Sequence[str] = (),
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, label)`` for each micro-batch.

    The query resumes from ``checkpoint`` and stops after processing all available input, unless
    ``trigger_interval`` is set (for example, "1 minute").

    If ``once_per`` is given, rows are deduplicated on those columns and only the first row per key
    is processed, however late a duplicate arrives. Keys are kept in Spark's state store, so each
    micro-batch looks up only its own keys and never scans earlier output.
    """
    # The query ID is stored in the checkpoint, so labels never collide across streams.
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps():
            if once_per:
                # Materialize so state is updated exactly once, however often the handler reads the
                # batch. Read it back in the caller's session, since stateful sessions disable AQE.
                batch_df = save(batch_df, reader=stream.sparkSession)
            handler(batch_df, f"{query_id.result()}/{batch_id}")

    if once_per:
        stream = stream.dropDuplicates(list(once_per))
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _state_defaults(stream.sparkSession):
        query = writer.trigger(**trigger).start()
    query_id.set_result(str(query.id))
    return query


def catch_up(
    stream: DataFrame,
    checkpoint: str,
    handler: MicroBatchHandler,
    *,
    once_per: Sequence[str] = (),
) -> None:
    """Process all new input since the last run, blocking until done; see `start_units`."""
    query = start_units(stream, checkpoint, handler, once_per=once_per)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_parquet(
    workspace: Workspace, path: str, schema: StructType, num_batches: int = 3
) -> DataFrame:
    """Stream a Parquet table in about ``num_batches`` micro-batches, or more if it is large.

    Only the columns in ``schema`` are read. A directory is streamed in place, so files added later
    are picked up by the next run. A single file cannot span micro-batches, so the first run splits
    it into several files. Later runs raise `VerificationError` if that file has been rewritten.
    """
    spark = workspace.spark
    if Folder(spark, path).is_file():
        path = _split_into_files(workspace, path, schema, num_batches)
    max_batch_bytes = MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    batch_bytes = min(Folder(spark, path).size() // num_batches + 1, max_batch_bytes)
    return (
        spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        .schema(schema)
        .parquet(path)
    )


def _split_into_files(
    workspace: Workspace, path: str, schema: StructType, num_batches: int
) -> str:
    """Split a Parquet file into several files, unless already split, and return their directory."""
    source_file = Folder(workspace.spark, path)
    label = "cut into units"
    file_metadata = {"bytes": source_file.size(), "modified": source_file.modified()}
    staging_table = workspace.table("inbox", schema)
    split_commit = staging_table.committed(label)
    if split_commit is None:
        source_df = workspace.spark.read.schema(schema).parquet(path)
        staging_table = workspace.table(
            "inbox", schema, rows_per_file=source_df.count() // num_batches + 1
        )
        split_commit = staging_table.commit(
            [staging_table.stage(source_df)], label=label, details=file_metadata
        )
    if split_commit.details != file_metadata:
        raise VerificationError(
            f"{path} has changed; deliver late rows as new files of a folder"
        )
    [folder] = staging_table.paths_of(split_commit) or [staging_table.path]
    return folder


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset `STATE_SETTINGS`. A query copies them when it starts."""
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
