"""Remove repeated passages using Rabin-Karp hashes of sliding word windows.

One row per window would be many times the size of the corpus, so hashes are shuffled as arrays:

1. Documents are hash-partitioned into *blocks*. Each block hashes its windows and sends each
   distinct hash to its *bucket* once. Even a passage in a third of all documents therefore costs
   only one hash per block.
2. Each bucket counts its hashes in a streaming pass, storing each only once, and sends those seen
   in multiple blocks back to those blocks.
3. Each block flags these windows along with its local duplicates, and merges them into intervals.

Blocks and buckets stay the same size and grow in number with the corpus. A second, independent
hash selects the bucket, so a window can collide only with the million or so others in that bucket.
Its false positive probability is about 1e-13 regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkframe.errors import MappingError
from bulkframe.functions.columns import total
from bulkframe.llm.texts import (
    EncodedWords,
    to_list_array,
    sizes_to_bounds,
    count_per_segment,
    hash_words,
    text_or_empty,
)
from bulkframe.sources.folders import save

BLOCK_BYTES = 2**22
BLOCKS_PER_BUCKET = 2
HASHES_AT_ONCE = 2**21

# Polynomial hashes modulo 2**64 have known collisions in windows of over a thousand words.
MAX_WINDOW_WORDS = 512

# Odd bases for the comparison hash and the bucketing hash.
_BASE = 0x9E3779B97F4A7C13
_BUCKET_BASE = 0xC2B2AE3D27D4EB4B

_ROW_BYTES = 32
_ALREADY_EMITTED = -1
_RESULT_SCHEMA = """
    doc_id bigint, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, stop: bigint>>, kept_text string"""


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word in a window of ``window_words`` words that occurs more than once.

    All occurrences are removed, including repeats within a document. For each row, returns
    ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (maximal intervals of zero-based word
    indices, ``stop`` exclusive) and ``kept_text`` (the remaining words, joined by single spaces).

    Null, empty and short texts have no windows, so nothing is removed from them. A duplicate row
    counts as another occurrence of all its windows. A null ``doc_id`` is passed through.
    """
    if not 1 <= window_words <= MAX_WINDOW_WORDS:
        raise MappingError(f"a window must have from 1 to {MAX_WINDOW_WORDS} words")
    texts, num_blocks = _assign_row_keys(docs, block_bytes)
    num_buckets = num_blocks // BLOCKS_PER_BUCKET + 1

    def hash_block(block: pa.Table) -> pa.Table:
        return _hashes_by_bucket(block, window_words, num_buckets)

    def deduplicate_block(block: pa.Table, shared_hashes: pa.Table) -> pa.Table:
        return _remove_repeated_windows(
            block, _flatten_to_numpy(shared_hashes["hashes"]), window_words
        )

    def group_by_block():
        block_id = F.pmod(F.xxhash64("lot"), num_blocks).alias("block")
        return texts.select("doc_id", "text", block_id).groupBy("block")

    block_hashes = group_by_block().applyInArrow(
        hash_block, "bucket bigint, hashes array<bigint>, block bigint"
    )
    shared_hashes = block_hashes.groupBy("bucket").applyInArrow(
        _find_shared_hashes, "block bigint, hashes array<bigint>"
    )
    return (
        group_by_block()
        .cogroup(shared_hashes.groupBy("block"))
        .applyInArrow(deduplicate_block, _RESULT_SCHEMA)
    )


def _assign_row_keys(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the texts with a unique row key in ``lot``, and the number of blocks required."""
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    aggregates = (
        total(F.octet_length("text") + _ROW_BYTES),
        F.count("*"),
        F.count_distinct("doc_id"),
    )
    total_bytes, num_rows, num_distinct_ids = texts.agg(*aggregates).first()
    num_blocks = total_bytes // block_bytes + 1
    if num_distinct_ids == num_rows:
        return texts.withColumn("lot", F.col("doc_id")), num_blocks
    # Materialise the generated keys so that a task retry cannot assign different ones.
    return save(texts.withColumn("lot", F.monotonically_increasing_id())), num_blocks


def _window_hashes(
    words: EncodedWords, starts: np.ndarray, width: int, *bases: int
) -> Iterator[np.ndarray]:
    """For each base, yield the sum of ``hash(word k) * base**k`` over each window, modulo 2**64.

    The rolling hash is a difference of prefix sums, rescaled using the base's modular inverse.
    """
    word_hashes = hash_words(words.vocabulary)[words.codes]
    for base in bases:
        prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes * _powers(base, len(word_hashes)), out=prefix_sums[1:])
        scale = _powers(pow(base, -1, 2**64), len(word_hashes))[starts]
        yield ((prefix_sums[starts + width] - prefix_sums[starts]) * scale).view(
            np.int64
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _hashes_by_bucket(block: pa.Table, width: int, num_buckets: int) -> pa.Table:
    words = EncodedWords.of(block["text"].combine_chunks())
    hashes, bucket_hashes = _window_hashes(
        words, words.window_starts(width), width, _BASE, _BUCKET_BASE
    )
    distinct_hashes, first_indices = np.unique(hashes, return_index=True)
    # The low bits of a polynomial hash modulo a power of two mix poorly.
    bucketed = _group_hashes_by(
        "bucket", (bucket_hashes[first_indices] >> 24) % num_buckets, distinct_hashes
    )
    return pa.table(bucketed).append_column(
        "block", pa.repeat(block["block"][0], len(bucketed))
    )


def _find_shared_hashes(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the hashes that occur in multiple blocks, grouped by block.

    For each hash seen so far, ``pending_blocks`` holds its only source block, or
    `_ALREADY_EMITTED` once it has been reported as shared.
    """
    seen_hashes = pending_blocks = np.zeros(0, np.int64)
    for batch in _coalesce_batches(bucket):
        sizes = pc.list_value_length(batch["hashes"]).to_numpy()
        hashes = np.concatenate([seen_hashes, _flatten_to_numpy(batch["hashes"])])
        source_blocks = np.concatenate(
            [pending_blocks, np.repeat(batch["block"].to_numpy(), sizes)]
        )
        seen_hashes, inverse, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_unique = (counts == 1)[inverse]
        pending_blocks = np.full(len(seen_hashes), _ALREADY_EMITTED)
        pending_blocks[inverse[is_unique]] = source_blocks[is_unique]
        should_emit = ~is_unique & (source_blocks != _ALREADY_EMITTED)
        yield _group_hashes_by("block", source_blocks[should_emit], hashes[should_emit])


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_hashes = [], 0
    for batch in batches:
        buffer.append(batch)
        num_hashes += len(batch["hashes"].flatten())
        if num_hashes >= HASHES_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, num_hashes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _remove_repeated_windows(
    block: pa.Table, shared_hashes: np.ndarray, width: int
) -> pa.Table:
    words = EncodedWords.of(block["text"].combine_chunks())
    starts = words.window_starts(width)
    [hashes] = _window_hashes(words, starts, width, _BASE)
    _, inverse, counts = np.unique(
        np.append(hashes, shared_hashes), return_inverse=True, return_counts=True
    )
    is_repeated = (counts > 1)[inverse[: len(hashes)]]
    is_removed = words.covered(starts[is_repeated], width)

    n_words = np.diff(words.bounds)
    n_removed = count_per_segment(words.bounds, is_removed)
    remaining_words = to_list_array(
        sizes_to_bounds(n_words - n_removed),
        words.vocabulary.take(words.codes[~is_removed]),
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": n_words,
            "n_removed": n_removed,
            "removed": _merge_windows(starts[is_repeated], width, words.bounds),
            "kept_text": pc.binary_join(
                remaining_words, pa.scalar(" ", words.vocabulary.type)
            ),
        }
    )


def _merge_windows(starts: np.ndarray, width: int, bounds: np.ndarray) -> pa.ListArray:
    """Merge overlapping or adjacent windows within each text."""
    text_ids = np.searchsorted(bounds, starts, "right") - 1
    is_span_start = (np.diff(text_ids, prepend=-1) > 0) | (
        np.diff(starts, prepend=0) > width
    )
    is_span_end = np.roll(is_span_start, -1)
    relative_starts = starts - bounds[text_ids]
    spans = pa.StructArray.from_arrays(
        [relative_starts[is_span_start], relative_starts[is_span_end] + width],
        ["start", "stop"],
    )
    return to_list_array(
        np.searchsorted(text_ids[is_span_start], np.arange(len(bounds))), spans
    )


def _group_hashes_by(
    key_column: str, keys: np.ndarray, hashes: np.ndarray
) -> pa.RecordBatch:
    distinct_keys, sizes = np.unique(keys, return_counts=True)
    hash_lists = to_list_array(sizes_to_bounds(sizes), hashes[np.argsort(keys)])
    return pa.record_batch({key_column: distinct_keys, "hashes": hash_lists})


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()
