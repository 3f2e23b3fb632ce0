"""Test lossless WARC round trips and the reader's handling of simulated corruption."""

from __future__ import annotations

import io
import random
import struct
from contextlib import suppress
from itertools import accumulate, count
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from bulkframe import TargetError
from bulkframe.llm import queries
from bulkframe.llm.warc import read_warc, write_warc
from bulkframe.llm.warc_format import (
    ArchiveReader,
    CorruptArchiveError,
    format_record,
    parse_record,
    write_archive,
)
from bulkframe.llm.zstd_frames import DICTIONARY_MAGIC, FrameFile
from bulkframe.plans import expected_sql
from tests.dying_tasks import run_with_task_failures
from tests.helpers import assert_matches_sql, rows_of, sql_rows
from tests.llm.corpus import generate_prose, write_corpus

FIELDS = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:a>", "WARC-Date": "2025"}
RECORDS = [
    format_record(FIELDS | {"WARC-Target-URI": n}, generate_prose(n, 99).encode())
    for n in range(99)
]
RECORD = format_record(FIELDS | {"WARC-Target-URI": "x"}, b"body")


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def read_frames(archive: bytes, limit: int = 2**20) -> list[bytes]:
    return list(ArchiveReader(io.BytesIO(archive), limit))


def make_archive(records: list[bytes]) -> bytes:
    stream = io.BytesIO()
    write_archive(stream, records)
    return stream.getvalue()


def recover_frames(archive: bytes) -> tuple[list[bytes], int]:
    """Return all decodable frames and the number of corruption errors encountered."""
    reader = ArchiveReader(io.BytesIO(archive), 2**20)
    frames = []
    for error_count in count():
        with suppress(CorruptArchiveError):
            frames.extend(reader)
            return frames, error_count


def make_uncompressed_frame(content: bytes) -> bytes:
    """Build a zstd frame with a single raw block, as used for incompressible data."""
    block_header = (len(content) << 3 | 1).to_bytes(3, "little")
    return (
        zstandard.FRAME_HEADER
        + struct.pack("<BI", 0xA0, len(content))
        + block_header
        + content
    )


def make_edge_case_pages() -> pa.Table:
    html = [
        None,
        "",
        "é" * 500,
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
        generate_prose(0, 200_000),
    ]
    html.append("\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0")
    urls = [
        None,
        "",
        "http://example.com/a b\r\nWARC-Type: revisit",
        *["http://é.example"] * 6,
    ]
    return pa.table({"page_id": range(-2, 7), "url": urls, "html": html})


@pytest.mark.parametrize("pages", ["sample", "odd", "empty"])
def test_job_matches_reference_sql(spark, sample_dir, tmp_path, pages):
    pages_table = (
        make_edge_case_pages() if pages == "odd" else make_edge_case_pages()[:0]
    )
    corpus_dir = (
        sample_dir if pages == "sample" else write_corpus(tmp_path, pages=pages_table)
    )
    job = queries.warc_roundtrip
    assert_matches_sql(job(spark, corpus_dir), expected_sql(job), corpus_dir)


def test_task_retry_after_write_does_not_duplicate_records(tmp_path):
    corpus_dir = write_corpus(tmp_path, pages=make_edge_case_pages())
    job = queries.warc_roundtrip
    assert run_with_task_failures([job], corpus_dir) == [
        sorted(sql_rows(expected_sql(job), corpus_dir))
    ]


def test_payloads_round_trip_and_revisits_reference_original_response(spark, tmp_path):
    pages_df = spark.createDataFrame(make_edge_case_pages())
    null_id_df = pages_df.where("page_id = 0").withColumn("page_id", F.lit(None))
    pages_df = pages_df.union(pages_df.where("page_id = 0")).union(null_id_df)
    conflicting_columns = dict.fromkeys(["payload", "original", "content"], F.lit(1))
    output_dir = str(tmp_path / "50% a é")
    archives_df = write_warc(pages_df.withColumns(conflicting_columns), output_dir)
    assert sum(row.records for row in archives_df.collect()) == 11

    records = read_warc(spark, output_dir).collect()
    responses = {r.record_id: r for r in records if r.record_type == "response"}
    html_by_id = {
        str(page["page_id"]): page["html"] or ""
        for page in make_edge_case_pages().to_pylist()
    }
    assert (len(records), len(responses)) == (11, 8)
    for record in records:
        response = responses[record.fields.get("warc-refers-to", record.record_id)]
        assert (
            response.payload
            == html_by_id[record.fields.get("warc-page-id", "0")].encode()
        )
        assert record is response or record.payload == b""
    with pytest.raises(TargetError):
        write_warc(pages_df, output_dir)


def test_writes_dictionary_then_one_frame_per_record():
    stream = io.BytesIO()
    write_archive(stream, RECORDS)
    archive = stream.getvalue()
    magic, size = struct.unpack_from("<II", archive)
    assert magic == DICTIONARY_MAGIC
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    )
    reader = ArchiveReader(io.BytesIO(archive), 2**20)
    assert [
        decompressor.decompress(archive[reader.offset :]) for _ in reader
    ] == RECORDS
    with pytest.raises(CorruptArchiveError, match="bad_frame"):
        read_frames(archive[8 + size :])

    compressed_dict_frame = make_skippable_frame(
        DICTIONARY_MAGIC, zstandard.compress(archive[8 : 8 + size])
    )
    assert (
        read_frames(
            compressed_dict_frame
            + make_skippable_frame(0x184D2A50, b"other")
            + archive[8 + size :]
        )
        == RECORDS
    )


@pytest.mark.parametrize(
    ("old", "new", "fault"),
    [
        (b"WARC/1.1", b"WARC/9.9", "bad_version"),
        (b"WARC-Date:", b"WARC-Date", "bad_header"),
        (b"WARC-Date", b"Other", "missing_warc-date"),
        (b"WARC-Target-URI", b"Other", "missing_warc-target-uri"),
        (b"Length: 4", b"Length: 5", "bad_length"),
        (b"Length: 4", b"Length: +4", "bad_length"),
        (b"body\r\n\r\n", b"body\n\n\n\n", "bad_length"),
        (b"body\r\n\r\n", b"body\r\n\r\n" + RECORD, "bad_length"),
        (b"body", b"BODY", "bad_block_digest"),
        (
            b"WARC-Date",
            b"WARC-Payload-Digest: sha1:AAAA\r\nWARC-Date",
            "bad_payload_digest",
        ),
    ],
)
def test_rejects_malformed_record(old, new, fault):
    with pytest.raises(CorruptArchiveError, match=fault):
        parse_record(RECORD.replace(old, new))


def test_parses_case_insensitive_field_names_and_folded_values():
    fields, payload = parse_record(
        RECORD.replace(b"WARC-Date: 2025", b"warc-DATE:2025\r\n\t03")
    )
    assert (fields["warc-date"], payload) == ("2025 03", b"body")


def test_rejects_frame_exceeding_decompressed_size_limit():
    with pytest.raises(CorruptArchiveError, match="too_large"):
        read_frames(zstandard.compress(bytes(10_000)), limit=9_999)


def test_reports_corruption_at_its_offset_and_preserves_valid_records(spark, tmp_path):
    valid = zstandard.compress(RECORD)
    corrupt = zstandard.compress(RECORD.replace(b"body", b"bod"))
    archives = {
        "a": valid + corrupt + valid,
        "b": valid + valid[:-3],
        "c": b"no archive",
        "d": b"",
    }
    for name, content in archives.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
    rows = rows_of(
        read_warc(spark, str(tmp_path)), "archive", "offset", "fault", "payload"
    )
    assert [(Path(path).name[0], *rest) for path, *rest in rows] == [
        ("a", 0, None, b"body"),
        ("a", len(valid), "bad_length", None),
        ("a", len(valid + corrupt), None, b"body"),
        ("b", 0, None, b"body"),
        ("b", len(valid), "cut_off", None),
        ("c", 0, "bad_frame", None),
    ]


@pytest.mark.parametrize("checksum", [False, True])
def test_finds_frame_boundaries_from_headers_for_all_block_types(checksum):
    contents = [
        b"",
        bytes(400_000),
        random.Random(0).randbytes(5_000_000),
        RECORD * 9000,
        b"x",
    ]
    compress = zstandard.ZstdCompressor(write_checksum=checksum).compress
    frames = [
        *map(compress, contents),
        make_skippable_frame(0x184D2A50, zstandard.FRAME_HEADER),
    ]
    offsets = [0, *accumulate(map(len, frames))]
    frame_file = FrameFile(io.BytesIO(b"".join(frames)))
    assert [frame_file.following(offset) for offset in offsets[:-1]] == offsets[1:]
    assert read_frames(b"".join(frames), limit=2**23) == contents


def test_corrupt_byte_drops_at_most_its_own_record_and_loss_is_reported():
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    before, target, after = map(compress, RECORDS[:3])
    for offset in range(len(target)):
        corrupt = (
            target[:offset] + bytes([target[offset] ^ 0xFF]) + target[offset + 1 :]
        )
        frames, error_count = recover_frames(before + corrupt + after)
        assert frames == (RECORDS[:3:2] if error_count else RECORDS[:3])


def test_corrupt_dictionary_is_reported_and_does_not_affect_next_archive():
    archive = make_archive(RECORDS)
    frames, error_count = recover_frames(
        archive[:16] + bytes(200) + archive[216:] + archive
    )
    assert (frames, error_count) == (RECORDS, len(RECORDS) + 1)


@pytest.mark.parametrize("splits", [3, 24])
def test_reads_same_rows_regardless_of_split_size(spark, tmp_path, splits):
    inner_archive = b"".join(map(zstandard.compress, RECORDS))
    nested_record = format_record(FIELDS | {"WARC-Target-URI": "nested"}, inner_archive)
    parts = [
        make_archive(RECORDS[:50]),
        make_uncompressed_frame(nested_record),
        make_archive(RECORDS[50:]),
    ]
    (tmp_path / "a.warc.zst").write_bytes(
        b"".join([*parts, b"junk" * 2000, inner_archive[:-9]])
    )
    (tmp_path / "b.warc.zst").write_bytes(zstandard.compress(RECORD))
    size = (tmp_path / "a.warc.zst").stat().st_size

    columns = ("archive", "offset", "fault", "url", "payload")
    records_df = read_warc(spark, str(tmp_path), split_bytes=size // splits + 1)
    rows = rows_of(
        records_df.withColumn("task", F.spark_partition_id()), *columns, "task"
    )
    assert [row[:-1] for row in rows] == rows_of(
        read_warc(spark, str(tmp_path)), *columns
    )
    urls = [str(n) for n in range(len(RECORDS))]
    expected = [
        *urls[:50],
        "nested",
        *urls[50:],
        "bad_frame",
        *urls[:-1],
        "cut_off",
        "x",
    ]
    assert [fault or url for _, _, fault, url, *_ in rows] == expected
    assert len({row[-1] for row in rows}) > splits // 3 + 1
