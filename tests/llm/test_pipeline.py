"""Test the pipeline on a corpus with known toxic and duplicate texts. The toxic word is made up."""

from __future__ import annotations

import os
import re
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from bulkframe import Workspace
from tests.dying_tasks import run_with_task_failures
from tests.helpers import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    make_documents_table,
    write_corpus,
)

CLEAN = range(120)
TOXIC = range(120, 160)
EXACT_COPY = 160
NEAR_COPY = 161


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    texts = [generate_prose(n, 20_000 if n == 1 else 60) for n in CLEAN]
    texts += [f"{generate_prose(n, 30)} grolk {generate_prose(-n, 30)}" for n in TOXIC]
    texts += [texts[0].replace(" ", "", 5), f"{texts[1]} ka"]
    sources = ["small" if n % 5 == 0 else "hot" for n in range(len(texts))]
    labelled_ids = range(0, 160, 2)
    toxic_labels = pa.array([int(n in TOXIC) for n in labelled_ids], pa.int32())
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=make_documents_table(texts, source=sources),
        labels=pa.table({"doc_id": labelled_ids, "toxic": toxic_labels}),
    )


def test_each_stage_removes_only_expected_documents(spark, planted_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, planted_dir, tmp_path)
    stage_dfs = [
        Workspace(spark, tmp_path).latest_report(name)
        for name, _ in corpus_pipeline.STAGES
    ]
    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [n for (n,) in rows_of(df, "doc_id")] for df in stage_dfs[:-1]
    )
    assert non_toxic_ids == [*CLEAN, EXACT_COPY, NEAR_COPY]
    assert exact_dedup_ids == [*CLEAN, NEAR_COPY]
    assert near_dedup_ids == [*CLEAN]
    assert set(CLEAN[::5]) < set(mixed_ids) < set(CLEAN)
    assert rows_of(packed_df.where("piece = 0"), "doc_id") == list(zip(mixed_ids))
    assert {tuple(df.columns) for df in stage_dfs[:-1]} == {
        ("doc_id", "text", "lang", "source", "n_chars")
    }


def test_task_retries_do_not_change_output(spark, planted_dir):
    [packed_rows] = run_with_task_failures([corpus_pipeline.run], planted_dir)
    assert packed_rows == rows_of(corpus_pipeline.run(spark, planted_dir))


@pytest.mark.parametrize("rows", ["odd", "empty"])
def test_stages_handle_edge_case_and_empty_input_and_preserve_columns(
    spark, planted_dir, rows
):
    texts = [*EDGE_CASE_TEXTS, "sent twice", "sent twice", "nameless"]
    docs_df = make_documents_df(
        spark, texts, doc_id=[*range(len(EDGE_CASE_TEXTS)), 99, 99, None]
    )
    docs_df = docs_df if rows == "odd" else docs_df.limit(0)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = stage(spark, docs_df, planted_dir)
        assert filtered_df.columns == docs_df.columns
        docs_df = spark.createDataFrame(filtered_df.toArrow())
    expected = [*range(2, len(EDGE_CASE_TEXTS)), 99] if rows == "odd" else []
    assert rows_of(pack(spark, docs_df, planted_dir), "doc_id") == list(zip(expected))


def test_readme_example_runs_unmodified(spark):
    readme = (Path(__file__).parents[2] / "README.md").read_text("utf-8")
    [example] = re.findall(r"```python\n(from bulkframe\.llm.*?)```", readme, re.DOTALL)
    texts = [
        generate_prose(0, 60),
        f"{generate_prose(1, 60)} {generate_prose(0, 60)}",
        "too short",
    ]
    namespace = {
        "docs": make_documents_df(spark, texts),
        "tokenizers": os.environ["TOKENIZER_DIR"],
    }
    exec(example, namespace)
    [sequence] = namespace["sequences"].collect()
    assert [part.doc_id for part in sequence.pieces] == [1]
