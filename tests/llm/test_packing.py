"""Test tokenization against the reference tokenizer and packing against exhaustive search."""

from __future__ import annotations

import os
import random
import struct
import tracemalloc
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, chain
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bulkframe import InputError
from bulkframe.llm import queries
from bulkframe.llm.bin_completion import best_fit, complete_bins, lower_bound
from bulkframe.llm.packing import assemble_sequences, pack_pieces
from bulkframe.llm.tokens import CachingEncoder, tokenize_documents
from tests.helpers import rows_of, sql_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose


def tokenizer_file(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizers(name: str = queries.TOKENIZER_FILE) -> tuple[Tokenizer, CachingEncoder]:
    tokenizer_json = Path(tokenizer_file(name)).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), CachingEncoder(tokenizer_json)


def encode_token_ids(text: str | None, name: str = queries.TOKENIZER_FILE) -> list[int]:
    return tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids


def as_bytes(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    best = {0: (0, capacity)}
    for mask in range(1, 1 << len(sizes)):
        previous = (
            (best[mask ^ 1 << n], size) for n, size in enumerate(sizes) if mask >> n & 1
        )
        best[mask] = min(
            (
                (bin_count, load + size)
                if load + size <= capacity
                else (bin_count + 1, size)
            )
            for (bin_count, load), size in previous
        )
    return best[(1 << len(sizes)) - 1][0]


def count_gapless_sequences(packed_df, capacity: int) -> int:
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows_of(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces)
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, improved_count = random.Random(0), 0
    for _ in range(1500):
        capacity = rng.choice([12, 30, 100])
        low, high = rng.choice([(1, capacity), (capacity // 6, capacity // 2)])
        sizes = [rng.randint(low, high) for _ in range(rng.randrange(11))]
        bins = complete_bins(sizes, capacity, max_steps=10**6)
        assert sorted(chain(*bins)) == sorted(sizes)
        assert all(sum(items) <= capacity for items in bins)
        assert (
            lower_bound(sizes, capacity)
            <= len(bins)
            == optimal_bin_count(sizes, capacity)
        )
        improved_count += len(bins) < len(best_fit(sizes, capacity))
    assert improved_count >= 10


@pytest.mark.parametrize("max_steps", [0, 50, 5000])
def test_step_limited_search_packs_all_items(max_steps):
    sizes = random.Random(1).choices(range(20, 50), k=900)
    bins = complete_bins(sizes, 100, max_steps)
    assert sorted(chain(*bins)) == sorted(sizes)
    assert max(map(sum, bins)) <= 100
    assert len(bins) <= len(best_fit(sizes, 100))


EDGE_CASE_FRAGMENTS = [
    *"aJKé1.,!' \n\x0b \u030cİΣ😀",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_caching_encoder_matches_tokenizer(name, texts):
    expected = [as_bytes(encode_token_ids(text, name)) for text in texts]
    assert tokenizers(name)[1].encode(pa.array(texts)) == expected


def test_encoder_does_not_cache_long_texts_without_spaces():
    encoder = tokenizers(queries.TOKENIZER_FILE)[1]
    texts = [f"{n}{'漢字' * 500}" for n in range(200)]
    assert encoder.encode(pa.array(texts[:1])) == [as_bytes(encode_token_ids(texts[0]))]
    batch = pa.array(texts)
    tracemalloc.start()
    encoder.encode(batch)
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < batch.nbytes / 4


def test_job_matches_tokenizer_and_minimizes_sequence_count(spark, sample_dir):
    expected = []
    for doc_id, text in sql_rows(
        "SELECT doc_id, text FROM documents ORDER BY 1", sample_dir
    ):
        token_ids = [*encode_token_ids(text), 1]
        for piece, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = token_ids[start : start + 4096]
            expected.append(
                (doc_id, piece, start, len(chunk), zlib.crc32(as_bytes(chunk)))
            )
    packed_df = queries.sequence_packing(spark, sample_dir)
    assert rows_of(packed_df.drop("sequence_id", "offset")) == expected
    assert count_gapless_sequences(packed_df, 4096) == lower_bound(
        [row[3] for row in expected], 4096
    )


def test_documents_round_trip_through_sharded_packing(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_prose("long", 30_000)]
    texts += [generate_prose(n, n % 25) for n in range(200)]
    pieces_df = tokenize_documents(
        make_documents_df(spark, texts), tokenizer_file(), 64, end_id=1
    )
    packed_df = pack_pieces(pieces_df, 64, shard_pieces=300)
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed_df).collect():
        ends = [part.offset for part in sequence.pieces[1:]] + [sequence.length]
        for part, end in zip(sequence.pieces, ends):
            pieces_by_doc[part.doc_id][part.piece] = sequence.ids[
                4 * part.offset : 4 * end
            ]
    reassembled = {
        doc_id: b"".join(parts[n] for n in range(len(parts)))
        for doc_id, parts in pieces_by_doc.items()
    }
    assert reassembled == {
        n: as_bytes([*encode_token_ids(text), 1]) for n, text in enumerate(texts)
    }
    assert [len(pieces_by_doc[len(EDGE_CASE_TEXTS) + n]) for n in (0, 1)] == [1, 2]
    assert (
        count_gapless_sequences(packed_df, 64)
        <= 1.02 * sum(map(len, reassembled.values())) / 4 / 64
    )


def test_packs_duplicate_and_null_ids_and_preserves_extra_columns(spark):
    docs_df = make_documents_df(spark, ["a", "a", "a"], doc_id=[1, 1, None])
    extra_columns = dict.fromkeys(["row", "given", "shard", "offset"], F.lit("own"))
    packed_df = pack_pieces(
        tokenize_documents(docs_df, tokenizer_file(), 6, 1).withColumns(extra_columns),
        6,
    )
    assert rows_of(packed_df, "doc_id", "row") == [
        (None, "own"),
        (1, "own"),
        (1, "own"),
    ]
    assert count_gapless_sequences(packed_df, 6) == 1


def test_empty_input_returns_no_sequences(spark):
    assert rows_of(queries.build_packing_plan(make_documents_df(spark, []))) == []


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    pieces_df = spark.createDataFrame(
        [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(InputError):
        pack_pieces(pieces_df, 8)


@pytest.mark.parametrize("doc_id", ["bigint(null)", "7L"])
def test_null_or_duplicate_ids_do_not_skew_shards(spark, doc_id):
    pieces_df = spark.range(200).selectExpr(
        f"{doc_id} AS doc_id", "0 AS piece", "1L AS length"
    )
    packed_df = pack_pieces(pieces_df, capacity=200, shard_pieces=50)
    # All pieces would fit in a single sequence, so each shard produces exactly one.
    sizes = [size for _, size in rows_of(packed_df.groupBy("sequence_id").count())]
    assert sum(sizes) == 200
    assert max(sizes) < 70
