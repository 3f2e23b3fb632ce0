"""Test the toxicity classifier's gradients, held-out accuracy and per-language thresholds.

The toxic words in the small test corpora are made up.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from bulkframe.llm import queries
from bulkframe.llm.text_cnn import TextCnnConfig, train
from bulkframe.llm.toxicity import calibrate_thresholds, fit_toxicity, evaluate_toxicity
from tests.helpers import rows_of, sql_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    in_fold,
    generate_prose,
    make_documents_table,
    write_corpus,
)


def make_text_with_phrase(seed: int, phrase: str, word_count: int = 40) -> str:
    words = generate_prose(seed, word_count).split()
    words.insert(random.Random(seed).randrange(word_count + 1), phrase)
    return " ".join(words)


def train_classifier(texts: list[str], labels: list[int], config: TextCnnConfig):
    buckets, words = config.buckets(pa.array(texts))
    return train(
        np.split(buckets[words.codes], words.bounds[1:-1]), np.array(labels), config
    )


def test_gradients_match_finite_differences():
    texts = [make_text_with_phrase(n, "grolk" * (n % 2), 9 + n) for n in range(6)]
    labels = [0, 1] * 3
    config = TextCnnConfig(
        steps=0, filters=2, dimensions=3, region_words=4, min_texts=1
    )
    model = train_classifier(texts, labels, config)
    rng = np.random.default_rng(0)
    buckets, words = config.buckets(pa.array(texts))
    batch = *model.regions(model.rows_of(buckets)[words.codes], words.bounds), np.array(
        labels
    )
    model.kernels = model.kernels.astype(np.float64)
    for name in ("embeddings", "biases", "readout", "intercept"):
        setattr(model, name, rng.normal(0, 0.5, getattr(model, name).shape))

    for name, gradient in model.gradients(*batch)[1].items():
        weights = getattr(model, name)
        step = rng.normal(0, 1e-7, weights.shape) * (weights != 0)
        step[0] *= name != "embeddings"
        losses = []
        for perturbed_weights in (weights + step, weights - step, weights):
            setattr(model, name, perturbed_weights)
            losses.append(model.gradients(*batch)[0])
        central_difference = (losses[0] - losses[1]) / 2
        assert central_difference == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=0
        )


def test_wide_filters_learn_word_order():
    phrases = ["grolk vimp", "vimp grolk", "", ""]
    texts = [make_text_with_phrase(n, phrases[n % 4]) for n in range(500)]
    labels = [int(n % 4 == 0) for n in range(500)]
    scores = (
        train_classifier(texts[:400], labels[:400], TextCnnConfig())
        .scores(pa.array(texts[400:]))
        .to_numpy()
    )
    assert np.mean((scores >= 0.5) == labels[400:]) >= 0.97


def test_held_out_recall_and_false_positive_rate_meet_targets(spark, sample_dir):
    ground_truth = dict(sql_rows("SELECT doc_id, toxic FROM labels", sample_dir))
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert [(len(rows),)] == sql_rows("SELECT count(*) FROM documents", sample_dir)
    assert all(row.held_out == in_fold(row.doc_id, 5, 0) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and ground_truth.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate <= 0.03
    assert recall >= 0.7


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [int(in_fold(n, 5, 0)) for n in range(80)]
    texts = [
        make_text_with_phrase(n, "grolk" * toxic) for n, toxic in enumerate(held_out)
    ]
    labels = pa.table({"doc_id": range(80), "toxic": pa.array(held_out, pa.int32())})
    corpus_dir = write_corpus(
        tmp_path, documents=make_documents_table(texts), labels=labels
    )
    assert (
        rows_of(queries.toxicity_scores(spark, corpus_dir), "predicted") == [(0,)] * 80
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark):
    texts = [
        make_text_with_phrase(n, "grolk" * (n % 2), 20 * (1 + n % 30))
        for n in range(120)
    ]
    label_rows = [(n, n % 2) for n in range(120)] + [
        (1, 1),
        (500, 1),
        (None, 1),
        (2, None),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    model = fit_toxicity(make_documents_df(spark, texts), labels_df)

    long_text = generate_prose("long", 200_000)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} GROLK!", "Grolks", "Grolks"]
    docs_df = make_documents_df(
        spark, texts, doc_id=[None, *range(1, len(texts) - 2), 99, 99]
    )
    predictions = rows_of(evaluate_toxicity(docs_df, model, labels_df))
    assert [row[-1] for row in predictions] == [False] * (len(texts) - 3) + [True] * 3
    assert [row[1] for row in predictions[:3]] == [0, 0, 0]


def test_empty_input_returns_empty_result(spark):
    docs_df = make_documents_df(spark, [])
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    assert (
        rows_of(evaluate_toxicity(docs_df, fit_toxicity(docs_df, labels_df), labels_df))
        == []
    )


def test_selects_optimal_threshold_closest_to_half_per_language(spark):
    scores = {
        "sure": (0.0, 1.0),
        "timid": (0.1, 0.305),
        "eager": (0.705, 0.9),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, pair[toxic], toxic)
        for lang, pair in scores.items()
        for toxic in [0, 1] * 20
    ]
    rows += [("rare", 0.2, 1), ("rare", 0.1, 0), ("clean", 0.0, 0)]
    schema = "doc_id long, lang string, score double, toxic int"
    scored_df = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], schema)
    expected = [("eager", 0.71), ("sure", 0.5), ("timid", 0.3)]
    assert rows_of(calibrate_thresholds(scored_df, scored_df)) == expected
