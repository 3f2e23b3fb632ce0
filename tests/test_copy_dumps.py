"""Tests comparing block-based dump imports with a whole-file reference parser."""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections import defaultdict
from decimal import Decimal

import pytest

from bulkframe import Workspace, types
from bulkframe.plans.copy_csv import copy_import_dump, copy_import_dump_file
from tests.helpers import rows_of, sql_rows

FIELD = re.compile(r'(?:"((?:[^"]++|"")*+)"|([^",\r\n]*+))([,\n])')
PRICE = re.compile(r"-?[0-9]{1,17}\.[0-9]{2}")


def read_dumps(data_dir: str) -> dict[int, bytes]:
    dumps = defaultdict(bytes)
    query = (
        "SELECT DISTINCT block_id, dump_id, content FROM copy_dump_blocks ORDER BY 1"
    )
    for _, dump_id, content in sql_rows(query, data_dir):
        dumps[dump_id] += content
    return dumps


def parse_dump_products(dump: bytes) -> list[tuple] | None:
    """Parse a dump into numbered product records, or return None if it is invalid."""
    try:
        text = dump.decode()
    except UnicodeDecodeError:
        return None
    text += "\n" * (text[-1:] not in ("", "\n"))
    products, fields, offset = [], [], 0
    while match := FIELD.match(text, offset):
        (quoted, unquoted, delimiter), offset = match.groups(), match.end()
        fields.append(
            None if unquoted == "\\N" else unquoted or (quoted or "").replace('""', '"')
        )
        if delimiter == "\n":
            if len(fields) != 6 or None in fields[:5]:
                return None
            if not (
                re.fullmatch(types.UUID_PATTERN, fields[0])
                and PRICE.fullmatch(fields[4])
            ):
                return None
            products.append(
                (len(products) + 1, *fields[:4], Decimal(fields[4]), fields[5])
            )
            fields = []
    return products if offset == len(text) else None


def test_dump_is_fully_imported_or_quarantined_with_reason(spark, data_dir, tmp_path):
    parsed = {
        dump_id: parse_dump_products(dump)
        for dump_id, dump in read_dumps(data_dir).items()
    }
    expected = [
        (dump_id, *row)
        for dump_id, rows in sorted(parsed.items())
        for row in rows or []
    ]
    assert rows_of(copy_import_dump(spark, data_dir, tmp_path)) == expected
    quarantine = Workspace(spark, tmp_path).table(
        "quarantine", "file_id long, verdict string"
    )
    rejected_ids = sorted(
        (dump_id,) for dump_id, rows in parsed.items() if rows is None
    )
    assert (
        rows_of(quarantine.read().dropna(subset=["verdict"]), "file_id") == rejected_ids
    )


@pytest.mark.parametrize("mark", [b"", BOM_UTF8], ids=["sound", "byte order mark"])
def test_dump_file_import_matches_reference_parser(spark, odd_dir, tmp_path, mark):
    dump = mark + read_dumps(odd_dir)[0]
    (tmp_path / "products.csv").write_bytes(dump)
    products_df = copy_import_dump_file(spark, str(tmp_path / "products.csv"))
    assert rows_of(products_df.drop("dump_id")) == (
        [] if mark else parse_dump_products(dump)
    )
