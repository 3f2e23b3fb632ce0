"""Test that temperature weights meet their targets and sampled tokens match the weights."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from bulkframe import MappingError
from bulkframe.llm import queries
from bulkframe.llm.mixing import MixTarget, mix_sources
from tests.helpers import rows_of, sql_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    split_words,
)

SOURCES = ["hot"] * 1600 + ["null"] * 300 + [None] * 80 + [""] * 20
LONGEST = 20


@pytest.fixture
def skewed(spark):
    texts = ["word " * (n * 7 % LONGEST) for n in range(len(SOURCES))]
    return make_documents_df(spark, texts, source=SOURCES)


def entropy(weights) -> float:
    return -sum(weight * math.log2(weight) for weight in weights)


def test_weights_match_target_entropy_and_samples_match_weights(spark, skewed):
    mix = mix_sources(
        skewed, MixTarget(entropy_bits=1.5, max_epochs=99), block_tokens=200
    )
    sources = mix.sources.collect()
    samples = mix.draws.collect()
    assert entropy(source.weight for source in sources) == pytest.approx(1.5)
    assert mix.budget_tokens == sum(source.source_tokens for source in sources)
    normalizer = sum(source.source_tokens**mix.exponent for source in sources)
    sample_counts = Counter(sample.doc_id for sample in samples)
    assert len({(sample.doc_id, sample.epoch) for sample in samples}) == len(samples)
    for source in sources:
        assert source.weight == pytest.approx(
            source.source_tokens**mix.exponent / normalizer
        )
        source_samples = [
            sample for sample in samples if sample.source == source.source
        ]
        for fraction in (0.3, 1):
            sampled_tokens = sum(
                sample.n_tokens
                for sample in source_samples
                if sample.progress < fraction
            )
            assert (
                abs(sampled_tokens - fraction * source.weight * mix.budget_tokens)
                <= LONGEST / 2 + 1
            )
        counts = [
            sample_counts[n] for n, name in enumerate(SOURCES) if name == source.source
        ]
        assert max(counts) - min(counts) <= 1


def test_each_epoch_permutes_whole_blocks_independent_of_partitioning(spark, skewed):
    target = MixTarget(budget_tokens=63_000, max_epochs=3)
    samples = mix_sources(skewed, target, block_tokens=500).draws
    hot_samples = samples.where("source = 'hot'")
    block_keys = [row[1:] for row in rows_of(hot_samples, "progress", "epoch", "block")]
    block_order = [
        key
        for key, previous_key in zip(block_keys, [None, *block_keys])
        if key != previous_key
    ]
    assert len(block_order) == len(set(block_order))
    first_epoch, second_epoch = (
        [block for epoch, block in block_order if epoch == n] for n in (0, 1)
    )
    assert first_epoch != second_epoch
    assert sorted(first_epoch) == sorted(second_epoch)
    repartitioned_samples = mix_sources(
        skewed.repartition(7), target, block_tokens=500
    ).draws
    assert rows_of(repartitioned_samples) == rows_of(samples)


def test_max_epochs_increases_exponent_or_reduces_budget(spark, skewed):
    fixed_budget_mix = mix_sources(
        skewed, MixTarget(evenness=1, max_epochs=2, budget_tokens=21_000)
    )
    assert 0 < fixed_budget_mix.exponent < 1
    assert (
        max(
            source.quota / source.source_tokens
            for source in fixed_budget_mix.sources.collect()
        )
        == 2
    )
    auto_budget_mix = mix_sources(skewed, MixTarget(evenness=1, max_epochs=2))
    assert auto_budget_mix.exponent == pytest.approx(0, abs=1e-4)
    assert rows_of(auto_budget_mix.sources, "quota") == [(2 * 210,)] * 4
    with pytest.raises(MappingError):
        mix_sources(skewed, MixTarget(max_epochs=2, budget_tokens=42_001))


@pytest.mark.parametrize(("max_epochs", "least_budget"), [(1, 6000), (4, 10_001)])
def test_minor_source_is_capped_at_max_epochs_without_reducing_budget(
    spark, max_epochs, least_budget
):
    source_names = ["large"] * 700 + ["small"] * 300 + ["stray"]
    docs = make_documents_df(spark, ["word " * 9] * 1000 + [None], source=source_names)
    mix = mix_sources(docs, MixTarget(max_epochs=max_epochs))
    weights = dict(rows_of(mix.sources, "source", "weight"))
    assert mix.budget_tokens >= least_budget
    assert sum(weights.values()) == pytest.approx(1, abs=1e-4)
    assert weights["large"] / weights["small"] == pytest.approx(
        (7 / 3) ** mix.exponent, rel=1e-3
    )
    sampled_tokens = dict(rows_of(mix.draws.groupBy("source").sum("n_tokens")))
    assert sampled_tokens["stray"] == max_epochs
    assert sampled_tokens == pytest.approx(
        {n: w * mix.budget_tokens for n, w in weights.items()}, abs=6
    )


@pytest.mark.parametrize(
    "fault", [{"minor_share": -0.1}, {"evenness": 2}, {"max_epochs": 0}]
)
def test_rejects_invalid_target(fault):
    with pytest.raises(MappingError):
        MixTarget(**fault)


def test_single_source_with_edge_case_rows_is_sampled_once(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 100_000), "twice", "twice", "nameless"]
    docs = make_documents_df(
        spark, texts, doc_id=[*range(len(texts) - 3), 99, 99, None]
    )
    expected = [
        (n, len(split_words(text)) + 1) for n, text in enumerate(texts[:-3])
    ] + [(99, 2)]
    assert rows_of(mix_sources(docs).draws, "doc_id", "n_tokens") == expected


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(make_documents_df(spark, []))
    assert (mix.budget_tokens, rows_of(mix.draws)) == (0, [])


def test_job_balances_sources_and_preserves_total_token_count(spark, sample_dir):
    original_tokens = Counter()
    for source, text in sql_rows("SELECT source, text FROM documents", sample_dir):
        original_tokens[source] += len(split_words(text)) + 1
    samples = queries.source_mixing(spark, sample_dir)
    sampled_tokens = dict(rows_of(samples.groupBy("source").sum("n_tokens")))
    assert sum(sampled_tokens.values()) == pytest.approx(
        original_tokens.total(), rel=0.02
    )
    original_shares, sampled_shares = (
        [n / sum(counts.values()) for n in counts.values()]
        for counts in (original_tokens, sampled_tokens)
    )
    assert (
        entropy(sampled_shares)
        > (entropy(original_shares) + math.log2(len(original_tokens))) / 2
    )
