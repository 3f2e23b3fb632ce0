"""Tests for COPY CSV files: byte-exact output, whole-file reads and block-based reads."""

from __future__ import annotations

import random
import zlib
from codecs import BOM_UTF8
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from bulkframe import (
    ColumnSpec,
    TableMapping,
    Workspace,
    read_copy_csv,
    types,
    write_copy_csv,
)
from bulkframe.operators.copy_blocks import split_blocks
from bulkframe.operators.copy_csv import QUARANTINE_SCHEMA, verify_batches
from bulkframe.plans import copy_csv
from bulkframe.plans.catalog import INSPECTION, Catalog
from bulkframe.sources.copy_files import read_records
from bulkframe.sources.folders import save
from bulkframe.sources.task_files import publish_file
from tests.helpers import exchanges, rows_of, sql_rows

PAIR = TableMapping(
    [ColumnSpec("id", types.INT, nullable=False), ColumnSpec("text", types.TEXT)]
)


def read_exported_files(output_dir: Path) -> list[bytes]:
    by_name = {
        path.name: path.read_bytes() for path in (output_dir / "files").rglob("*.csv")
    }
    return [by_name[name] for name in sorted(by_name)]


def test_exported_files_sorted_by_name_match_batches(spark, odd_dir, tmp_path):
    lines = rows_of(
        copy_csv.copy_export_products(spark, odd_dir, tmp_path, batch_size=30)
    )
    records = [line.encode() + b"\n" for *_, line in lines]
    assert len(records) > 300
    assert read_exported_files(tmp_path) == [
        b"".join(records[n : n + 30]) for n in range(0, len(records), 30)
    ]


def test_manifest_matches_exported_files(spark, data_dir, tmp_path):
    manifest = rows_of(
        copy_csv.copy_export_manifest(spark, data_dir, tmp_path, batch_size=300)
    )
    lines = [row[-1] for row in rows_of(copy_csv.copy_export_products(spark, data_dir))]
    expected = []
    for index, content in enumerate(read_exported_files(tmp_path)):
        batch = lines[index * 300 : (index + 1) * 300]
        checksum = sum(
            zlib.crc32(f"{n}:{line}".encode()) for n, line in enumerate(batch, start=1)
        )
        name = f"batch-{index + 1:012d}.csv"
        assert next(tmp_path.rglob(name)).read_bytes() == content
        expected.append((index + 1, len(batch), len(content), checksum, name))
    assert manifest == expected
    assert sum(row[1] for row in manifest) == len(lines)


@pytest.mark.parametrize("stored", [[(2, 1, "b"), (2, 2, "a")], [(2, 1, "a")], []])
def test_verify_batches_reports_mismatched_batch(spark, stored):
    schema = "batch_no long, record_no long, record string"
    source_df = spark.createDataFrame([(2, 1, "a"), (2, 2, "b")], schema)
    with pytest.raises(PySparkException, match="batch 2 differs"):
        verify_batches(source_df, spark.createDataFrame(stored, schema)).count()


def test_types_without_spark_equivalent_round_trip(spark, odd_dir, tmp_path):
    df = Catalog(spark, odd_dir).table("inspection_feed")
    column_types = {column.name: column.type for column in INSPECTION.columns}
    canonical_df = df.select(
        [t.decode(t.encode(df[c])).alias(c) for c, t in column_types.items()]
    )
    for name, time_col in (("at", "shift_nanos"), ("on", "local_at")):
        column_types[name] = types.WithOffset(column_types[time_col])
        with_offset = types.WithOffset.of(
            canonical_df[time_col], canonical_df["offset_seconds"]
        )
        canonical_df = canonical_df.withColumn(name, with_offset)
    mapping = TableMapping.of(**column_types)
    write_copy_csv(canonical_df, mapping, f"{tmp_path}/out", records_per_file=40)
    reloaded_df = read_copy_csv(spark, f"{tmp_path}/out", mapping)
    assert reloaded_df.count() == canonical_df.count()
    assert reloaded_df.exceptAll(canonical_df).isEmpty()


@pytest.mark.parametrize("block_bytes", [1, 61, 10_000])
def test_block_read_matches_whole_file_read(spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr("bulkframe.sources.copy_files.BLOCK_BYTES", block_bytes)
    rng = random.Random(block_bytes)
    fields = [
        "",
        "plain é",
        "\\N",
        '""',
        '"\n"',
        '"a""\n\n""b,\r\n"',
        '"' + "long\n" * 30 + '"',
    ]
    valid = "".join(
        ",".join(rng.choices(fields, k=2)) + "\n" for _ in range(25)
    ).encode()
    # The malformed files are synthetic test data.
    malformed = [
        valid + b'"open',
        b'a"b\nc"d\n' + valid,
        b"a\r\n",
        b"\xff",
        BOM_UTF8 + b'""',
    ]
    for index, content in enumerate(
        [valid, valid[:-1], b"\n\n", BOM_UTF8 + b"abc", *malformed]
    ):
        (tmp_path / f"{index} é%.csv").write_bytes(content)

    whole_file_df = read_records(spark, str(tmp_path))
    assert rows_of(whole_file_df.groupBy("well_formed").count()) == [
        (False, 5),
        (True, 53),
    ]
    assert (BOM_UTF8.decode() + "abc",) in rows_of(whole_file_df, "record")
    assert rows_of(read_records(spark, str(tmp_path), whole_file_bytes=0)) == rows_of(
        whole_file_df
    )


@pytest.fixture
def block_moves(monkeypatch) -> list[str]:
    """Record the name of each exchange in the query plan that carries block content."""
    exchange_names = []

    def spy_save(df):
        exchange_names.extend(
            name for name, cols in exchanges(df) if cols & {"content", "text"}
        )
        return save(df)

    monkeypatch.setattr("bulkframe.operators.copy_blocks.save", spy_save)
    return exchange_names


def test_file_blocks_are_not_broadcast_or_shuffled(spark, tmp_path, block_moves):
    (tmp_path / "rows.csv").write_text('1,"a\nb"\n2,c\n')
    records_df = read_records(spark, str(tmp_path), whole_file_bytes=0)
    assert rows_of(records_df, "record_no", "record") == [(1, '1,"a\nb"'), (2, "2,c")]
    assert block_moves == []


def test_blocks_with_small_size_estimate_are_not_broadcast(spark, block_moves):
    content_expr = "CAST(repeat(id || ',a\\n', 1000) AS binary) AS content"
    blocks_df = spark.range(3).selectExpr(
        "1 AS file_id", "id AS block_id", content_expr
    )
    assert split_blocks(blocks_df).count() == 3000
    assert "BroadcastExchange" not in block_moves


def test_hidden_files_are_not_silently_skipped(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    for name in (
        "_b.csv",
        "march/.c.csv",
        "_april/d.csv",
        "_SUCCESS",
        "march/_SUCCESS",
    ):
        (input_dir / name).parent.mkdir(exist_ok=True)
        (input_dir / name).write_text("1,a\n")
    copy_csv.copy_import_folder(spark, str(input_dir), tmp_path)
    quarantine = Workspace(spark, tmp_path).table(
        "quarantine", "file_id string, verdict string"
    )
    rejected = [
        (path.partition("/inbox/")[2], reason)
        for path, reason in rows_of(quarantine.read())
    ]
    assert rejected == [
        (name, "hidden_name") for name in ("_april", "_b.csv", "march/.c.csv")
    ]
    with pytest.raises(PySparkException, match="hides the file"):
        read_copy_csv(spark, str(input_dir), PAIR).collect()


def test_publish_file_is_atomic(tmp_path):
    with pytest.raises(ConnectionError), publish_file(
        str(tmp_path), "a.csv"
    ) as failed_attempt:
        failed_attempt.write(b"half")
        with publish_file(f"file:{tmp_path}", "a.csv") as retry_attempt:
            retry_attempt.write(b"whole")
            assert not (tmp_path / "a.csv").exists()
        raise ConnectionError
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        ("a.csv", b"whole")
    ]


# The malformed files are synthetic test data.
@pytest.mark.parametrize(
    ("content", "message"),
    [
        ('1,"hidden', "the file is malformed"),
        ("1,a\n2,hidden,c\n", "record 2: expected 2 fields"),
        ("1,a\nhidden,b\n", "record 2: bad value in column 'id'"),
        ("\\N,hidden\n", "record 1: bad value in column 'id'"),
    ],
)
def test_strict_read_reports_error_without_leaking_data(
    spark, tmp_path_factory, content, message
):
    folder = tmp_path_factory.mktemp("strict")
    (folder / "rows.csv").write_text(content)
    with pytest.raises(PySparkException, match=message) as exc_info:
        read_copy_csv(spark, str(folder), PAIR).collect()
    assert "hidden" not in str(exc_info.value)


def test_folder_import_matches_table_import(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    files = dict(
        sql_rows("SELECT file_id, content FROM copy_files WHERE content <> ''", odd_dir)
    )
    mismatch_df = copy_csv.copy_file_audit(spark, odd_dir).where(
        "verdict = 'count_mismatch'"
    )
    for file_id in files.keys() - {row.file_id for row in mismatch_df.collect()}:
        (input_dir / f"file{file_id}").write_bytes(files[file_id].encode())

    folder_rows = rows_of(
        copy_csv.copy_import_folder(spark, str(input_dir), tmp_path / "out")
    )
    keyed_rows = [
        (int(path.rpartition("/file")[2]), *values) for path, *values in folder_rows
    ]
    assert (
        sorted(keyed_rows) == rows_of(copy_csv.copy_import_files(spark, odd_dir)) != []
    )

    schema = f"file_id string, {QUARANTINE_SCHEMA}"
    rejected = rows_of(
        Workspace(spark, tmp_path / "out").table("quarantine", schema).read()
    )
    assert len(rejected) + len({row[0] for row in keyed_rows}) == len(
        list(input_dir.iterdir())
    )
    reasons = {"malformed", "wrong_field_count", "null_value", "too_long", "bad_format"}
    assert {row[1] for row in rejected} == reasons


def test_malformed_files_are_reported(spark, odd_dir, tmp_path):
    copy_csv.copy_parse_records(spark, odd_dir, tmp_path)
    malformed_df = copy_csv.copy_file_audit(spark, odd_dir).where(
        "verdict = 'malformed'"
    )
    report_df = Workspace(spark, tmp_path).latest_report("malformed_files")
    assert rows_of(report_df) == rows_of(malformed_df, "file_id") != []
