"""Test that exact deduplication by radix partitioning matches grouping by equality."""

from __future__ import annotations

from collections import defaultdict

from bulkframe.llm import exact_dedup, queries
from bulkframe.llm.exact_dedup import find_exact_duplicates
from bulkframe.plans import expected_sql
from tests.helpers import assert_matches_sql, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_table,
    write_corpus,
)


def test_job_matches_reference_sql(spark, sample_dir):
    job = queries.exact_dedup
    assert_matches_sql(job(spark, sample_dir), expected_sql(job), sample_dir)


def test_ignores_whitespace_and_keeps_longest_text_then_lowest_id(spark, tmp_path):
    texts = ["ab", "a b", "a\tb", "A b", "é😀 ", "é😀", "a b", *EDGE_CASE_TEXTS]
    folder = write_corpus(tmp_path, documents=make_documents_table(texts))
    job = queries.exact_dedup
    result = job(spark, folder)
    assert_matches_sql(result, expected_sql(job), folder)
    assert rows_of(result, "doc_id", "keep_id")[:4] == [(0, 1), (1, 1), (2, 1), (3, 3)]


def test_distinguishes_texts_that_end_or_differ_at_segment_boundaries(spark):
    initial_bytes = exact_dedup.INITIAL_SEGMENT_BYTES
    boundaries = [
        initial_bytes,
        initial_bytes + initial_bytes * exact_dedup.SEGMENT_GROWTH_FACTOR,
        200_000,
    ]
    suffixes = ("", "\0", "é", "è")
    texts = [
        "x" * (boundary + n) + suffix
        for boundary in boundaries
        for n in (-1, 0)
        for suffix in suffixes
    ]
    texts += [
        *texts[::2],
        "a" * initial_bytes + "same",
        "b" * initial_bytes + "same",
    ] * 2
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text].append(doc_id)
    expected = [
        (n, ids[0], len(ids), n == ids[0]) for ids in groups.values() for n in ids
    ]
    assert rows_of(find_exact_duplicates(make_documents_df(spark, texts))) == sorted(
        expected
    )


def test_counts_duplicate_rows_and_does_not_group_null_ids(spark):
    docs = make_documents_df(
        spark, ["a", "a", "a", "a", None, ""], doc_id=[-5, -5, 7, None, 8, 9]
    )
    assert rows_of(find_exact_duplicates(docs)) == [
        (None, None, 1, True),
        (-5, -5, 3, True),
        (-5, -5, 3, True),
        (7, -5, 3, False),
        (8, 8, 2, True),
        (9, 8, 2, False),
    ]


def test_empty_input_returns_empty_result(spark):
    result = find_exact_duplicates(make_documents_df(spark, []))
    assert (result.columns, result.count()) == (
        ["doc_id", "keep_id", "group_size", "kept"],
        0,
    )
