"""Test counts and Jensen-Shannon distances against plain Python, and filtering against labels."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from bulkframe.llm import queries
from bulkframe.llm.quality import COUNT_COLUMNS, QualityRules, evaluate_quality
from tests.helpers import rows_of, sql_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    split_words,
)


def counted_by_hand(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_word_count = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def jensen_shannon_distance(p: list[float], q: list[float]) -> float:
    pairs = [*zip(p, q), *zip(q, p)]
    return math.sqrt(sum(a * math.log2(2 * a / (a + b)) for a, b in pairs if a) / 2)


def test_job_matches_reference_counts_and_filters_low_quality_documents(
    spark, sample_dir
):
    query = "SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id) ORDER BY 1"
    ground_truth = sql_rows(query, sample_dir)
    result_df = queries.quality_rules(spark, sample_dir)
    rows = rows_of(result_df, "doc_id", *COUNT_COLUMNS, "base_failed", "kept")
    assert [row[:-1] for row in rows] == [
        (n, *counted_by_hand(text)) for n, text, _ in ground_truth
    ]
    assert not any(failed and is_kept for *_, failed, is_kept in rows)
    low_quality_pass_rate, high_quality_pass_rate = (
        np.mean(
            [
                row[-1]
                for row, truth_row in zip(rows, ground_truth)
                if truth_row[2] == label and not row[-2]
            ]
        )
        for label in (0, 1)
    )
    assert low_quality_pass_rate <= 0.15
    assert high_quality_pass_rate >= 0.99


def test_edge_case_rows_are_evaluated_with_base_rules_only(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \n \na\na\r\n#<é>",
        "a a a a",
        "x y",
        "z x y z",
        generate_prose(0, 49),
    ]
    texts += [generate_prose(0, 200_000), generate_prose(1, 50), generate_prose(1, 50)]
    doc_ids = [None, *range(len(texts) - 3), 99, 99]
    expected = [
        (doc_id, *counts, not counts[-1], None, None)
        for doc_id, counts in zip(doc_ids, map(counted_by_hand, texts))
    ]
    assert (
        rows_of(evaluate_quality(make_documents_df(spark, texts, doc_id=doc_ids)))
        == expected
    )


def test_distances_are_measured_against_reference_histograms(spark):
    texts = [f"the {letter * 4}" for letter in "abcd"] + ["the THE the 1"]
    rules = QualityRules(min_words=1, common_words=1, min_reference_texts=2)
    rows = sorted(
        evaluate_quality(
            make_documents_df(spark, texts, lang=["aa"] * 5), rules
        ).collect()
    )
    assert (rows[0].char_distance, rows[0].word_distance) == (0, 0)
    expected_char_distance = jensen_shannon_distance(
        [3 / 13, 6 / 13, 3 / 13, 1 / 13], [1 / 8, 7 / 8, 0, 0]
    )
    assert rows[-1].char_distance == pytest.approx(expected_char_distance, abs=1e-6)
    assert rows[-1].word_distance == pytest.approx(
        jensen_shannon_distance([0.75, 0.25], [0.5, 0.5]), abs=1e-6
    )


def test_drops_low_quality_and_wrong_language_texts_despite_heavy_duplication(spark):
    valid = [
        (generate_prose(n, 200, lang), lang) for n in range(30) for lang in ("aa", "cc")
    ]
    unknown_lang = [
        (generate_prose(n, 200, "bb" if n % 2 else "cc"), None) for n in range(12)
    ]
    invalid = [
        (generate_prose("x", 200, "cc"), "aa"),
        (generate_prose("y", 200).upper(), None),
    ]
    invalid += [(generate_prose("z", 200).replace(" ", "### "), "aa")] * 75
    texts, languages = zip(*valid, *unknown_lang, *invalid)
    rows = rows_of(
        evaluate_quality(make_documents_df(spark, texts, lang=languages)),
        "doc_id",
        "kept",
    )
    assert [is_kept for _, is_kept in rows] == [True] * len(valid + unknown_lang) + [
        False
    ] * len(invalid)


def test_empty_input_returns_empty_result(spark):
    assert rows_of(evaluate_quality(make_documents_df(spark, []))) == []
