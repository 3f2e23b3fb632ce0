"""Licence texts are found in any dress, and only whole. The copyright holders are made up."""

from __future__ import annotations

import hashlib
import textwrap

import pytest

from bulkframe.llm import licence_texts, queries
from bulkframe.llm.licence_texts import (
    APACHE_HEADER,
    MIT,
    MPL_HEADER,
    load_builtin_licences,
)
from bulkframe.llm.licences import read_licence_texts, scan_licences
from tests.helpers import rows_of, sql_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose

BSD = licence_texts.BSD.format(third_clause=licence_texts.BSD_THIRD_CLAUSE)
RESPELT_BSD = BSD.replace("copyright holder ", "copyright\nowner ").replace(
    " and ", " & "
)

CASES = [
    (MIT, [("MIT", "document")]),
    (
        f"MIT Licence\r\n\r\nCopyright (c) 2020 Ann Other\r\n{MIT.upper()}",
        [("MIT", "document")],
    ),
    (textwrap.indent(f"© Ann\n{textwrap.fill(MIT, 12)}", " * "), [("MIT", "document")]),
    (
        f"(C) 1999 Ann\nAll rights reserved.\n{RESPELT_BSD}",
        [("BSD-3-Clause", "document")],
    ),
    (MIT.replace("free of charge", "for a fee"), []),
    (f"{MIT}\nNot for commercial use.", []),
    (
        f"{generate_prose(1, 40)}\n\n{MPL_HEADER.replace('https', 'http')}",
        [("MPL-2.0", "paragraph")],
    ),
    (APACHE_HEADER, [("Apache-2.0", "document"), ("Apache-2.0", "paragraph")]),
    (
        f"{generate_prose(2, 100_000)}\n# SPDX-License-Identifier: ISC",
        [("ISC", "line")],
    ),
    (
        "a\n\nb\nReleased under the “MIT” licence!\nReleased under MIT",
        [("MIT", "line")],
    ),
    ("It is not released under the MIT License.", []),
    ("Licensed under the Apache License, Version 1.0.", []),
    *((text, []) for text in EDGE_CASE_TEXTS),
]


@pytest.mark.parametrize("broadcast_digests", [10**5, 0])
def test_matches_only_complete_texts_regardless_of_formatting(
    spark, monkeypatch, broadcast_digests
):
    monkeypatch.setattr("bulkframe.llm.licences.BROADCAST_DIGESTS", broadcast_digests)
    texts, expected = zip(*CASES)
    rows = sorted(
        scan_licences(
            make_documents_df(spark, texts), load_builtin_licences(spark)
        ).collect()
    )
    assert [list(map(tuple, row.matches)) for row in rows] == list(expected)
    assert [row.license_ids for row in rows] == [
        sorted(dict(matches)) for matches in expected
    ]
    assert rows[0].canonical_sha256 == rows[2].canonical_sha256
    assert rows[texts.index(None)].canonical_sha256 == hashlib.sha256().hexdigest()


def test_job_finds_same_notices_as_exact_line_search(spark, sample_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    expected = [
        (
            doc_id,
            [name for name, notice in notices.items() if notice in text.split("\n")],
        )
        for doc_id, text in sql_rows(
            "SELECT doc_id, text FROM documents ORDER BY 1", sample_dir
        )
    ]
    assert any(names for _, names in expected)
    assert (
        rows_of(queries.licence_scan(spark, sample_dir), "doc_id", "license_ids")
        == expected
    )


def test_loads_licences_from_directory_and_handles_edge_case_rows(spark, tmp_path):
    files = {"Own-1.0.txt": "Do as you like.", "Twin": "do as YOU like", "Blank": "-"}
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    licence_catalog = read_licence_texts(spark, str(tmp_path))
    docs = make_documents_df(
        spark, ["Do as\nyou like"] * 3 + [""], doc_id=[1, 1, None, 2]
    )
    expected = [(1, ["Own-1.0", "Twin"]), (2, [])]
    assert (
        rows_of(scan_licences(docs, licence_catalog), "doc_id", "license_ids")
        == expected
    )
    assert rows_of(scan_licences(make_documents_df(spark, []), licence_catalog)) == []
