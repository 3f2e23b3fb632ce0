"""Test substring deduplication against a reference that counts word windows directly."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from bulkframe import MappingError
from bulkframe.llm import queries
from bulkframe.llm.substring_dedup import remove_repeated_passages
from bulkframe.plans import expected_sql
from tests.helpers import assert_matches_sql, rows_of, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    split_words,
)


def reference_dedup(texts: list[str | None], width: int) -> list[tuple]:
    words_by_doc = [split_words(text) for text in texts]
    windows_by_doc = [
        [tuple(w[n : n + width]) for n in range(len(w) - width + 1)]
        for w in words_by_doc
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    rows = []
    for doc_id, (words, windows) in enumerate(zip(words_by_doc, windows_by_doc)):
        removed_indices = {
            n + k
            for n, window in enumerate(windows)
            if counts[window] > 1
            for k in range(width)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        kept_text = " ".join(
            word for n, word in enumerate(words) if n not in removed_indices
        )
        rows.append((doc_id, len(words), len(removed_indices), spans, kept_text))
    return rows


def test_job_matches_reference_sql(spark, sample_dir):
    job = queries.substring_dedup
    assert_matches_sql(job(spark, sample_dir), expected_sql(job), sample_dir)


@pytest.mark.parametrize(("width", "block_bytes"), [(1, 10**6), (7, 10**6), (7, 300)])
def test_matches_reference_regardless_of_block_size(spark, width, block_bytes):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices("abcA", k=rng.randrange(80))) for _ in range(60)
    ] + EDGE_CASE_TEXTS
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts), width, block_bytes
    )
    assert rows_of(result_df) == reference_dedup(texts, width)


def test_deduplicates_skewed_bucket_across_batches(spark, monkeypatch):
    monkeypatch.setattr("bulkframe.llm.substring_dedup.HASHES_AT_ONCE", 3)
    texts = [
        f"{generate_prose(n % 70, 6)} {'in every third text' * (n % 3 == 0)}"
        for n in range(90)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        rows = rows_of(
            remove_repeated_passages(
                make_documents_df(spark, texts), 4, block_bytes=300
            )
        )
    assert rows == reference_dedup(texts, 4)


def test_removes_repeated_passages_of_at_least_35_words_at_any_position(spark):
    at_threshold = generate_prose("exact", 35)
    below_threshold = generate_prose("short", 34)
    intra_doc = generate_prose("inner", 50)
    texts = [
        f"{generate_prose(0, 150_000)} {at_threshold}",
        at_threshold.replace(" ", "\t\n") + f" end {below_threshold}",
        f"start {below_threshold}",
        f"{intra_doc} between {intra_doc}",
        "same " * 36,
        "other " * 35,
    ]
    rows = rows_of(
        remove_repeated_passages(make_documents_df(spark, texts), block_bytes=10**5)
    )
    assert [row[2] for row in rows] == [35, 35, 0, 100, 36, 0]
    assert rows == reference_dedup(texts, 35)


def test_duplicate_rows_count_as_repeats_and_null_ids_are_preserved(spark):
    docs_df = make_documents_df(spark, ["a b", "a b", "c d"], doc_id=[1, 1, None])
    result_df = remove_repeated_passages(docs_df, 2)
    assert rows_of(result_df, "doc_id", "kept_text") == [
        (None, "c d"),
        (1, ""),
        (1, ""),
    ]


@pytest.mark.parametrize(("doc_id", "distinct_texts"), [(None, 50), (7, 1)])
def test_null_or_duplicate_ids_are_distributed_across_partitions(
    spark, doc_id, distinct_texts
):
    texts = [generate_prose(n % distinct_texts, 9) for n in range(60)]
    docs_df = make_documents_df(spark, texts, doc_id=[doc_id] * len(texts))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = remove_repeated_passages(docs_df, 4, block_bytes=300)
        rows = rows_of(result_df.select("kept_text", F.spark_partition_id()))
    assert [kept_text for kept_text, _ in rows] == sorted(
        row[-1] for row in reference_dedup(texts, 4)
    )
    assert len({partition_id for _, partition_id in rows}) > 3


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_removes_nothing_from_empty_or_blank_corpus(spark, texts):
    assert rows_of(
        remove_repeated_passages(make_documents_df(spark, texts))
    ) == reference_dedup(texts, 35)


@pytest.mark.parametrize("width", [0, 513])
def test_rejects_invalid_window_width(spark, width):
    with pytest.raises(MappingError):
        remove_repeated_passages(make_documents_df(spark, []), width)
