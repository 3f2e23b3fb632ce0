"""Read and write web pages as Zstandard-compressed WARC archives.

Tasks stream their archives, so no file or group of duplicate pages is fully loaded into memory.

Large archives are split at frame boundaries. Each task finds a candidate first frame in its byte
range by searching for a magic number, then scans frame headers to the end of the range. The
candidate is accepted if the previous scan ended at that offset. Otherwise (for example, when a
payload is itself an archive) the range is rescanned, so the output is independent of split size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bulkframe.errors import MappingError, TargetError
from bulkframe.llm.warc_format import (
    ArchiveReader,
    CorruptArchiveError,
    format_record,
    format_digest,
    parse_record,
    write_archive,
)
from bulkframe.llm.zstd_frames import FrameFile
from bulkframe.operators.joins import skew_join
from bulkframe.sources.folders import Folder, save
from bulkframe.sources.task_files import open_file, publish_file

SUFFIX = ".warc.zst"
PAGE_ID_FIELD = "WARC-Page-ID"
SPLIT_BYTES = 2**27

# Standard WARC profile URI for a revisit record whose payload matches the original.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_BATCH_BYTES = 2**22
_BATCH_ROWS = 2**10
_SPLIT_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "dictionary": pa.int64(),
    }
)
_SCAN_SCHEMA = _SPLIT_SCHEMA.append(pa.field("limit", pa.int64()))
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fault": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 1000,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new or empty ``folder``.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the largest
    ``page_id`` is written as a response, and the rest as revisit records that reference it and omit
    the payload. Each partition becomes one archive. Returns ``archive`` and ``records`` for each.

    Null html is written as an empty payload and a null url as ``about:blank``. Duplicate rows each
    produce a record. A page with a null ``page_id`` is always a response. Empty input leaves the
    folder empty. Other columns are ignored.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise TargetError("the folder for the archives is not empty")
    folder = target.create()
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = save(
        rows.where(F.length("payload") >= revisit_from_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
        .drop("pages")
    )
    is_revisit = F.col("page_id") < F.col("original")
    pages_to_write = skew_join(rows, originals, "content", "left").select(
        "page_id",
        "url",
        F.when(is_revisit, F.col("original")).alias("original"),
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.length("payload").alias("size"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(timestamp, **page) for page in _iter_rows(batches)
        )
        if first_record := next(records, None):
            name = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
            with publish_file(folder, name) as stream:
                count = write_archive(stream, chain([first_record], records))
            yield pa.record_batch({"archive": [f"{folder}/{name}"], "records": [count]})

    return save(
        pages_to_write.mapInArrow(write_partition, "archive string, records bigint")
    )


def read_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 2**28,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read records from one archive, or recursively from all ``*.warc.zst`` files in a folder.

    Returns ``archive``, ``offset`` (of the record's frame), ``fault``, ``record_id``,
    ``record_type``, ``url``, ``fields`` (all headers, keyed by lowercase name) and ``payload``.
    Archives larger than ``split_bytes`` are split across tasks without affecting the result.

    An undecodable frame, or a record with an invalid version, header, length or digest, produces a
    row with only ``archive``, ``offset`` and ``fault`` set, and reading resumes at the next frame.
    Empty files and folders produce no rows.
    """
    if split_bytes < 1:
        raise MappingError("a split must hold at least one byte")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in _iter_rows(batches):
            yield from _to_record_batches(_read_split(max_record_bytes, **split))

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.option("pathGlobFilter", f"*{SUFFIX}").load(path)
    archives = files.select(
        F.col("_metadata.file_path").alias("archive"),
        F.lit(0).cast("bigint").alias("start"),
        F.col("length").alias("stop"),
        F.lit(None).cast("bigint").alias("dictionary"),
    )
    return _plan_splits(archives, split_bytes).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _plan_splits(archives: DataFrame, split_bytes: int) -> DataFrame:
    """Plan frame-aligned splits of about ``split_bytes``, each with its ``dictionary`` offset."""
    size = F.col("stop")
    splits = archives.where(size <= split_bytes)
    offsets = F.explode(
        F.sequence("start", size - 1, F.lit(split_bytes).cast("bigint"))
    ).alias("cut")
    byte_ranges = archives.where(size > split_bytes).select("archive", size, offsets)
    if num_tasks := byte_ranges.count():
        limit = F.least(F.col("cut") + split_bytes, size).alias("limit")
        repartitioned = byte_ranges.select("archive", "cut", limit).repartition(
            num_tasks
        )
        candidates = repartitioned.mapInArrow(
            _scan_candidate_splits, from_arrow_schema(_SCAN_SCHEMA)
        )
        reconciled = candidates.groupBy("archive").applyInArrow(
            _reconcile_splits, from_arrow_schema(_SPLIT_SCHEMA)
        )
        splits = splits.union(reconciled.repartition(num_tasks))
    return splits


def _scan_candidate_splits(
    stretches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for byte_range in _iter_rows(stretches):
        with open_file(unquote(byte_range["archive"])) as stream:
            frame_file = FrameFile(stream)
            start = frame_file.search(byte_range["cut"], byte_range["limit"])
            stop, dict_offset = frame_file.walk(start, byte_range["limit"])
        candidate = {
            **byte_range,
            "start": start,
            "stop": stop,
            "dictionary": dict_offset,
        }
        yield pa.RecordBatch.from_pylist([candidate], _SCAN_SCHEMA)


def _reconcile_splits(walks: pa.Table) -> pa.Table:
    """Build contiguous splits for one archive from one small scan result row per byte range."""
    archive = walks["archive"][0].as_py()
    splits, start, active_dict_offset = [], 0, None
    with open_file(unquote(archive)) as stream:
        frame_file = FrameFile(stream)
        for candidate in walks.sort_by("limit").to_pylist():
            stop, dict_offset = candidate["stop"], candidate["dictionary"]
            if candidate["start"] != start:
                stop, dict_offset = frame_file.walk(start, candidate["limit"])
            if stop > start:
                splits.append(
                    {
                        **candidate,
                        "start": start,
                        "stop": stop,
                        "dictionary": active_dict_offset,
                    }
                )
            start, active_dict_offset = stop, (
                active_dict_offset if dict_offset is None else dict_offset
            )
    return pa.Table.from_pylist(splits, _SPLIT_SCHEMA)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    original: int | None,
    sha1: bytes,
    size: int,
    payload: bytes,
) -> bytes:
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_CHARACTERS),
        "WARC-Payload-Digest": format_digest(sha1),
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is not None:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, sha1),
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    return format_record(fields, f"{http_headers}\r\n\r\n".encode() + payload)


def _record_id(page_id: int | None, sha1: bytes) -> str:
    """Return a deterministic ID, so task retries and tasks writing revisits get the same value."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{sha1.hex()}').urn}>"


def _read_split(
    max_record_bytes: int, archive: str, start: int, stop: int, dictionary: int | None
) -> Iterator[dict]:
    path = unquote(archive)
    with open_file(path) as stream:
        reader = ArchiveReader(stream, max_record_bytes, start, stop, dictionary)
        while True:
            try:
                for frame in reader:
                    yield {
                        "archive": path,
                        "offset": reader.offset,
                        **_parse_frame(frame),
                    }
                return
            except CorruptArchiveError as error:
                yield {"archive": path, "offset": reader.offset, "fault": str(error)}


def _parse_frame(frame: bytes) -> dict:
    try:
        fields, payload = parse_record(frame)
    except CorruptArchiveError as error:
        return {"fault": str(error)}
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "payload": payload,
    }


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("payload", b""))
        if size >= _BATCH_BYTES or len(batch) == _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
