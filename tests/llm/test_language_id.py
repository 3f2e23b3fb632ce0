"""Test the string kernel against n-gram sets and language predictions against held-out labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from bulkframe.llm import queries
from bulkframe.llm.language_id import (
    NgramFeaturizer,
    fit_language_model,
    identify_languages,
)
from bulkframe.llm.sampling import sample_labelled_documents
from tests.helpers import rows_of, sql_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    in_fold,
    generate_prose,
    make_documents_table,
    write_corpus,
)


def test_kernel_counts_shared_ngrams():
    texts = {
        "Banana, BANDANA!": " banana bandana ",
        "an 12 and": " an and ",
        "ДА": " да ",
        "?": "",
    }
    ngrams = [
        {t[i : i + n] for n in range(1, 5) for i in range(len(t))}
        for t in texts.values()
    ]
    features = (
        NgramFeaturizer(bits=20).presence(pa.array(list(texts))).astype(np.float32)
    )
    assert (features @ features.T).tolist() == [
        [len(a & b) for b in ngrams] for a in ngrams
    ]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    true_labels = dict(sql_rows("SELECT doc_id, lang FROM documents", sample_dir))
    rows = queries.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == in_fold(row.doc_id, 4, 2) and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_training_excludes_held_out_and_null_labels(spark, tmp_path):
    true_labels = [*SYLLABLES] * 20
    input_labels = [
        "leak" if in_fold(n, 4, 2) else None if n < 6 else true_labels[n]
        for n in range(60)
    ]
    texts = [generate_prose(n % 45, 30, lang) for n, lang in enumerate(true_labels)]
    folder = write_corpus(
        tmp_path, documents=make_documents_table(texts, lang=input_labels)
    )
    predictions = rows_of(queries.language_id(spark, folder), "doc_id", "lang_pred")
    assert predictions == list(enumerate(true_labels))


def test_reads_full_text_and_marks_texts_without_letters_undetermined(spark):
    languages = [*SYLLABLES] * 5
    texts = [generate_prose(n, 300, lang) for n, lang in enumerate(languages)]
    model = fit_language_model(
        make_documents_df(spark, [*texts, "123"], lang=[*languages, "digits"]), 6
    )
    assert model.languages == sorted(SYLLABLES)
    texts = [
        None,
        "",
        "12 ?!",
        "1 " * 10**6 + generate_prose(0, 9, "cc"),
        "SCHÖBERG",
        "SCHÖBERG",
    ]
    docs = make_documents_df(spark, texts, doc_id=[None, 1, 2, 3, 4, 4])
    rows = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "cc", "bb", "bb"]
    assert [row.score > 0 for row in rows] == [False] * 3 + [True] * 3


@pytest.mark.parametrize("texts", [[], ["no language is given"]])
def test_predicts_undetermined_without_training_data(spark, texts):
    docs = make_documents_df(spark, texts)
    result = identify_languages(docs, fit_language_model(docs))
    assert rows_of(result, "lang_pred", "score") == [("und", 0.0)] * len(texts)


@pytest.mark.parametrize(
    ("max_rows", "max_bytes", "drawn"), [(30, 10**6, 30), (99, 200, 20)]
)
def test_sampling_respects_limits_and_preserves_minority_class(
    spark, max_rows, max_bytes, drawn
):
    texts = [f"{min(n, 300):010d}" for n in range(600)]
    docs = make_documents_df(spark, texts, lang=["rare"] * 3 + ["usual"] * 597)
    labels = docs.selectExpr("doc_id", "lang AS label")
    sample = sample_labelled_documents(docs, labels, max_rows, max_bytes).collect()
    assert len(sample) == len({row.text for row in sample}) == drawn
    assert [row.label for row in sample].count("rare") == 3
