"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (Pagh, 2016).

Each fingerprint bit is assigned a non-zero vector of ``radius + 1`` bits. Every non-zero ``v``
defines a hash table whose mask selects the bits whose vector has an odd dot product with ``v``. The
vectors of ``radius`` differing bits cannot span that space, so some ``v`` is orthogonal to them all
and its table masks out every difference. There are therefore no false negatives within the radius.

Exact duplicates share a fingerprint and are indexed once. Oversized buckets are split recursively
with the same scheme, using the bits not yet in their mask. Each level more than halves those bits,
so buckets become small without dropping any candidate.
"""

from __future__ import annotations

import json
from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkframe.errors import MappingError
from bulkframe.llm.components import connected_components
from bulkframe.llm.texts import (
    sizes_to_bounds,
    bounds_to_segment_ids,
    split_words,
    text_udf,
    text_or_empty,
)
from bulkframe.operators.joins import skew_join
from bulkframe.sources.folders import save

FINGERPRINT_BITS = 64
MAX_RADIUS = 4

# Buckets with more distinct fingerprints than this are split instead of compared pairwise.
BUCKET_LIMIT = 256

_SEED = 42


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance ``radius``.

    Returns ``doc_id``, ``fingerprint`` (see `compute_fingerprints`) and ``component_id``, the
    smallest ``doc_id`` in the connected component. Texts without words have fingerprint 0 and are
    linked like any other. Duplicate rows are deduplicated, and rows with a null ``doc_id`` are
    dropped because they cannot be referenced.
    """
    fingerprints = save(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    edges = find_similar_pairs(
        distinct_fingerprints.select("fingerprint"), radius, bucket_limit
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    memberships = distinct_fingerprints.join(
        components, "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    component_ids = memberships.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = skew_join(memberships, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return skew_join(fingerprints, component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bits set in over half of the shingle hashes.

    A shingle is ``shingle_words`` words, ASCII-lowercased and joined by spaces; a shorter text is
    a single shingle. Every occurrence of a shingle counts. The hash is XXH64 with seed 42.
    """
    if shingle_words < 1:
        raise MappingError("a shingle needs at least one word")
    fingerprint = text_udf(partial(_fingerprint_batch, length=shingle_words), "bigint")(
        text_or_empty()
    )
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    return docs_with_id.select("doc_id", fingerprint.alias("fingerprint")).distinct()


def find_similar_pairs(
    fingerprints: DataFrame, radius: int = 2, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Find pairs ``a < b`` of distinct ``fingerprint`` values within Hamming distance ``radius``."""
    if not 0 <= radius <= MAX_RADIUS:
        raise MappingError(f"the radius must be from 0 to {MAX_RADIUS} bits")
    # This many fingerprints can all be within the radius of each other, so no mask can split them.
    bucket_limit = max(bucket_limit, 2 ** (radius + 1))
    pending = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("mask"))
    masks, pair_dfs = [0], []
    while masks:
        entries = save(_find_candidate_buckets(pending, masks, radius))
        pair_dfs.append(
            _compare_within_buckets(
                entries.where(F.col("size") <= bucket_limit), radius
            )
        )
        pending = entries.where(F.col("size") > bucket_limit).select(
            "fingerprint", "mask"
        )
        # Safe to collect: the number of masks is bounded by the radius, regardless of input size.
        masks = [row.mask for row in pending.select("mask").distinct().collect()]
    return reduce(DataFrame.union, pair_dfs).distinct()


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return masks extending ``fixed_mask``; at least one excludes any ``radius`` other bits."""
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not fixed_mask >> bit & 1]
    vectors = range(1, 2 ** (radius + 1))
    masks = set()
    for table_vector in vectors:
        selected_bits = (
            bit
            for bit, bit_vector in zip(free_bits, cycle(vectors))
            if (bit_vector & table_vector).bit_count() % 2
        )
        masks.add(fixed_mask | sum(_bit_value(bit) for bit in selected_bits))
    return sorted(masks)


def _bit_value(bit: int) -> int:
    return -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit


def _fingerprint_batch(texts: pa.Array, length: int) -> pa.Array:
    hashes, shingle_counts = _shingle_hashes(texts, length)
    has_words = shingle_counts > 0
    starts = sizes_to_bounds(shingle_counts[has_words])[:-1]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(FINGERPRINT_BITS):
        majority = (
            2 * np.add.reduceat(hashes >> bit & 1, starts) > shingle_counts[has_words]
        )
        fingerprints[has_words] |= majority.astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))


def _shingle_hashes(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, and the number of shingles per text."""
    words, bounds = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(word_counts - length + 1, word_counts > 0)
    text_ids = bounds_to_segment_ids(sizes_to_bounds(shingle_counts))
    starts = (
        np.arange(len(text_ids)) + (bounds - sizes_to_bounds(shingle_counts))[text_ids]
    )
    positions = (starts + offset for offset in range(length))
    word_columns = [
        words.take(pa.array(position, mask=position >= bounds[text_ids + 1]))
        for position in positions
    ]
    shingles = pc.binary_join_element_wise(
        *word_columns, pa.scalar(" ", words.type), null_handling="skip"
    )
    encoded = shingles.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxhash.xxh64_intdigest, encoded, repeat(_SEED)), np.uint64),
        shingle_counts,
    )


def _find_candidate_buckets(
    fingerprints: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Bucket fingerprints by each refinement of their ``mask`` and drop singleton buckets."""
    refinements_json = json.dumps(
        {mask: covering_masks(radius, mask) for mask in masks}
    )
    refined_masks = F.from_json(F.lit(refinements_json), "map<string, array<bigint>>")[
        F.col("mask").cast("string")
    ]
    entries = fingerprints.select("fingerprint", F.explode(refined_masks).alias("mask"))
    if len(masks) > 1:
        # Different parent masks can produce the same refined mask.
        entries = entries.distinct()
    entries = entries.withColumn(
        "bucket", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    bucket_sizes = entries.groupBy("mask", "bucket").agg(F.count("*").alias("size"))
    return skew_join(entries, bucket_sizes.where(F.col("size") > 1), ["mask", "bucket"])


def _compare_within_buckets(entries: DataFrame, radius: int) -> DataFrame:
    buckets = entries.groupBy("mask", "bucket").agg(
        F.collect_list("fingerprint").alias("members")
    )
    a = F.col("a")
    matches = F.filter(
        "members", lambda b: (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= radius)
    )
    members = buckets.select("members", F.explode("members").alias("a"))
    return members.select(a, F.explode(matches).alias("b"))
