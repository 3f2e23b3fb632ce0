"""Folders of COPY CSV files: UTF-8, no header, no byte order mark, LF after each record."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from bulkframe.functions.columns import int_div
from bulkframe.operators.copy_blocks import split_blocks
from bulkframe.operators.copy_csv import decode_records, split_files
from bulkframe.operators.mapping import TableMapping
from bulkframe.operators.positions import validate_batch_size
from bulkframe.sources.folders import Folder, list_hidden_files, save
from bulkframe.sources.task_files import (
    encode_lines,
    open_file,
    publish_file,
    iter_key_groups,
)

WHOLE_FILE_BYTES = 32 * 1024 * 1024
BLOCK_BYTES = 1024 * 1024

_BLOCKS_PER_TASK = 32


def write_copy_csv(
    df: DataFrame,
    mapping: TableMapping,
    output_dir: str,
    records_per_file: int | None = 50_000,
) -> None:
    """Write rows as COPY CSV to a new directory, in no particular order and without a shuffle."""
    max_records = (
        0 if records_per_file is None else validate_batch_size(records_per_file)
    )
    lines_df = mapping.project(df).select(mapping.record())
    with mapping.hiding_values(df):
        lines_df.write.option("maxRecordsPerFile", max_records).text(
            output_dir, lineSep="\n"
        )


def batch_file_name(batch_no: Column) -> Column:
    """Build a batch's file name, e.g. ``batch-000000000007.csv``. Names sort in batch order."""
    return F.concat(
        F.lit("batch-"), F.lpad(batch_no.cast("string"), 12, "0"), F.lit(".csv")
    )


def write_batch_files(batches_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``line`` column of `assign_batches` output to one sorted file per batch.

    Tasks name their own files in a new directory, and ``_SUCCESS`` is added once all are written.
    Returns the written rows, materialized so that downstream actions do not recompute them.
    """
    target = Folder(batches_df.sparkSession, output_dir)
    output_dir = target.create()

    def write_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, file_chunks in iter_key_groups(chunks, "_file"):
            with publish_file(output_dir, file_name) as stream:
                for chunk in file_chunks:
                    stream.write(encode_lines(chunk["line"]))
                    yield chunk.drop_columns("_file")

    sorted_df = batches_df.repartition("batch_no").sortWithinPartitions("position")
    with_file_df = sorted_df.withColumn("_file", batch_file_name(F.col("batch_no")))
    written_df = save(with_file_df.mapInArrow(write_partition, batches_df.schema))
    target.publish_text("_SUCCESS", "")
    return written_df


def read_batch_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the output of `write_batch_files`, parsing ``batch_no`` from each file name."""
    batch_no = F.regexp_extract("file_id", r"/batch-([0-9]+)\.csv$", 1)
    return read_records(spark, input_dir).withColumn(
        "batch_no", batch_no.try_cast("bigint")
    )


def read_copy_csv(
    spark: SparkSession,
    input_dir: str,
    mapping: TableMapping,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Read a directory recursively into the declared types. Any invalid input fails the job."""
    return decode_records(read_records(spark, input_dir), mapping, keep)


def read_records(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read records from a file or directory tree, with the source file path as ``file_id``.

    Files of up to ``whole_file_bytes`` are parsed whole, without a shuffle. Larger files are read
    as blocks in parallel, with the same result. Each hidden file that Spark would skip produces a
    row with a null ``well_formed``.
    """
    file_id = F.col("_metadata.file_path").alias("file_id")
    size = F.col("_metadata.file_size")
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    records = split_files(
        files.where(size <= whole_file_bytes).select(file_id, "value"), "value"
    )

    listing = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    block_ids = F.explode(F.sequence(F.lit(0), int_div(size - 1, BLOCK_BYTES))).alias(
        "block_id"
    )
    block_locations = listing.where(size > whole_file_bytes).select(file_id, block_ids)
    if num_blocks := block_locations.count():
        num_tasks = max(
            num_blocks // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        fetch_blocks = partial(_read_blocks, block_bytes=BLOCK_BYTES, tasks=num_tasks)
        records = records.unionByName(split_blocks(block_locations, fetch_blocks))
    return records.unionByName(list_hidden_files(spark, path), allowMissingColumns=True)


def _read_blocks(places: DataFrame, block_bytes: int, tasks: int) -> DataFrame:
    """Shuffle block locations into ``tasks`` partitions before reading each block's ``content``."""

    def read_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            for i, location in enumerate(chunk.to_pylist()):
                with open_file(unquote(location["file_id"])) as stream:
                    content = stream.read_at(
                        block_bytes, location["block_id"] * block_bytes
                    )
                yield chunk.slice(i, 1).append_column(
                    "content", pa.array([content], pa.binary())
                )

    output_schema = StructType([*places.schema, StructField("content", BinaryType())])
    return places.repartition(tasks, "file_id", "block_id").mapInArrow(
        read_partition, output_schema
    )
