"""Test SimHash fingerprints, covering masks and connected components against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from bulkframe.llm import queries
from bulkframe.llm.components import connected_components
from bulkframe.llm.simhash import (
    find_similar_pairs,
    covering_masks,
    compute_fingerprints,
    find_near_duplicates,
)
from tests.helpers import rows_of, sql_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    make_documents_table,
    split_words,
    write_corpus,
)


def fingerprint(text: str | None, length: int = 3) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[n : n + length]), 42) for n in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def test_job_matches_all_pairs_comparison(spark, sample_dir, tmp_path):
    texts = [text for (text,) in sql_rows("SELECT text FROM documents", sample_dir)]
    source_words = generate_prose("drift", 4000).split()
    texts += [
        " ".join(source_words[start : start + 3000]) for start in range(0, 600, 10)
    ]
    corpus_dir = write_corpus(tmp_path, documents=make_documents_table(texts))
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    components = reference_components(fingerprints, similar_pairs)
    expected = [
        (doc_id, f"{value:016x}", min(components[doc_id]))
        for doc_id, value in fingerprints.items()
    ]
    assert rows_of(queries.simhash_dedup(spark, corpus_dir)) == sorted(expected)


@pytest.mark.parametrize("length", [1, 3])
def test_fingerprints_match_reference_for_edge_cases(spark, length):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B c",
        "a b c d",
        "É K x",
        "a " * 50,
        generate_prose(0, 100_000),
    ]
    expected = [
        (n, to_signed_int64(fingerprint(text, length))) for n, text in enumerate(texts)
    ]
    assert (
        rows_of(compute_fingerprints(make_documents_df(spark, texts), length))
        == expected
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_covering_guarantee_holds_at_every_level(radius):
    fixed_mask = 0
    for _ in range(4):
        masks = covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        for differing_bits in combinations(free_bits, min(radius, len(free_bits))):
            assert any(mask & sum(differing_bits) == 0 for mask in masks)
        assert all(mask & fixed_mask == fixed_mask for mask in masks)
        fixed_mask = masks[0]


def test_splitting_oversized_bucket_preserves_all_pairs(spark):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (rng.sample(range(40, 64), rng.randrange(5)) for _ in range(400))
    values = sorted(
        {
            to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    )
    expected = [
        (a, b) for a, b in combinations(values, 2) if ((a ^ b) % 2**64).bit_count() <= 2
    ]
    fingerprints_df = spark.createDataFrame(zip(values), "fingerprint bigint")
    assert (
        rows_of(find_similar_pairs(fingerprints_df, radius=2, bucket_limit=8))
        == expected
    )


def test_long_paths_stars_and_cycles_each_form_one_component(spark):
    edges = [(n, n + 1) for n in range(100)] + [(-1, -n) for n in range(2, 200)]
    edges += [(500 + n, 500 + (n + 1) % 9) for n in range(9)] + [
        (900, 901),
        (901, 900),
        (950, 950),
    ]
    component_ids = dict(
        rows_of(connected_components(spark.createDataFrame(edges, "a long, b long")))
    )
    assert component_ids.keys() == {node for edge in edges for node in edge}
    for node, component in reference_components(component_ids, edges).items():
        assert (
            {component_ids[member] for member in component}
            == {component_ids[node]}
            <= component
        )


def test_clusters_blank_texts_and_deduplicates_rows(spark):
    docs_df = make_documents_df(
        spark, [None, " ", "a b", "a b", "A\nB", "a b"], doc_id=[4, 3, 9, 9, 8, None]
    )
    expected = [(3, 3), (4, 3), (8, 8), (9, 8)]
    assert rows_of(find_near_duplicates(docs_df), "doc_id", "component_id") == expected


def test_empty_input_returns_empty_result(spark):
    assert rows_of(find_near_duplicates(make_documents_df(spark, []))) == []
