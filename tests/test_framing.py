"""Tests for the COPY CSV dialect, using fixed cases and a character-level reference parser."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from bulkframe.functions import framing
from bulkframe.operators.copy_csv import split_files, with_fields
from tests.helpers import rows_of

FIELD_ENCODING_CASES = [
    (None, "\\N"),
    ("", '""'),
    ("\\N", '"\\N"'),
    ("in\\Nside", '"in\\Nside"'),
    ("\\.", '"\\."'),
    ("\\.x", "\\.x"),
    ("plain", "plain"),
    ("a,b", '"a,b"'),
    ('say "hi"', '"say ""hi"""'),
    ("a\nb", '"a\nb"'),
    ("a\rb", '"a\rb"'),
    ("a\r\nb", '"a\r\nb"'),
    (" padded ", " padded "),
    ("tab\there", "tab\there"),
    ("back\\slash\\n", "back\\slash\\n"),
    ("café 東京 😀 ", "café 東京 😀 "),
]


def reference_parse(content: str) -> list[list[str | None]] | None:
    """Parse file content into records, or return None if it is malformed."""
    text = content if not content or content.endswith("\n") else content + "\n"
    records, fields, offset = [], [], 0
    while offset < len(text):
        if text[offset] == '"':
            segments = []
            while text[offset] == '"':
                end = text.find('"', offset + 1)
                if end < 0:
                    return None
                segments.append(text[offset + 1 : end])
                offset = end + 1
            fields.append('"'.join(segments))
        else:
            end = next(i for i in range(offset, len(text)) if text[i] in '",\r\n')
            fields.append(None if text[offset:end] == "\\N" else text[offset:end])
            offset = end
        if text[offset] not in ",\n":
            return None
        if text[offset] == "\n":
            records.append(fields)
            fields = []
        offset += 1
    return records


def parse_with_spark(spark, contents: list[str]) -> list[list[list[str | None]] | None]:
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "file_id int, content string"
    )
    parsed = [[] for _ in contents]
    records_df = with_fields(split_files(files_df))
    for file_id, well_formed, record_no, fields in rows_of(records_df.drop("record")):
        if not well_formed:
            parsed[file_id] = None
        elif record_no:
            parsed[file_id].append(fields)
    return parsed


def test_values_are_quoted_only_when_required(spark):
    df = spark.createDataFrame(FIELD_ENCODING_CASES, "value string, expected string")
    for expected, field in df.select(
        "expected", framing.frame_text(F.col("value"))
    ).collect():
        assert field == expected


def test_encoded_fields_parse_to_original_values(spark):
    record = ",".join(field for _, field in FIELD_ENCODING_CASES)
    assert parse_with_spark(spark, [record]) == [
        [[value for value, _ in FIELD_ENCODING_CASES]]
    ]


# The malformed files are synthetic test data.
@pytest.mark.parametrize(
    ("content", "records"),
    [
        ("", []),
        ("\n", [[""]]),
        ("a,b\nc", [["a", "b"], ["c"]]),
        (",\n\n", [["", ""], [""]]),
        ('"a\n', None),
        ('a"b\n', None),
        ('"a"b\n', None),
        ("a\r\n", None),
    ],
)
def test_file_parsing_edge_cases(spark, content, records):
    assert parse_with_spark(spark, [content]) == [records]


def test_all_short_inputs_match_reference_parser(spark):
    symbols = ['"', ",", "\n", "\r", "\\N", "é"]
    contents = [
        "".join(p) for size in range(6) for p in itertools.product(symbols, repeat=size)
    ]
    assert parse_with_spark(spark, contents) == [
        reference_parse(content) for content in contents
    ]


def test_random_values_round_trip(spark):
    rng = random.Random(5)
    symbols = ['"', ",", "\n", "\r", "\\", "N", ".", " ", "😀", "\0", "﻿"]
    rows = [
        tuple("".join(rng.choices(symbols, k=rng.randrange(6))) for _ in range(3))
        for _ in range(2000)
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    record = framing.join_fields(framing.frame_text(F.col(name)) for name in "abc")
    content = "".join(line + "\n" for (line,) in df.select(record).collect())
    assert parse_with_spark(spark, [content]) == [[list(row) for row in rows]]


def test_large_values_and_files_do_not_overflow_stack(spark):
    value = 'x"\n' * 300_000
    large_record = '"' + value.replace('"', '""') + '"\n'
    assert parse_with_spark(spark, [large_record, large_record[:-2]]) == [
        [[value]],
        None,
    ]
    files_df = spark.createDataFrame(
        [(1, '"a",b\n' * 300_000)], "file_id int, content string"
    )
    assert split_files(files_df).where("well_formed").count() == 300_000
