"""Tokenize documents and split the token ids into pieces of bounded length."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bulkframe.errors import MappingError
from bulkframe.llm.texts import (
    EncodedWords,
    to_list_array,
    iter_chunks,
    release_memory,
    text_or_empty,
)

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Limit both entry count and word length: in scripts without spaces, a word is a whole paragraph.
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_BYTES = 48

_TRAILING_PUNCTUATION_PATTERN = r"([A-Za-zß-öø-ÿ])([.,;:!?]+)$"
_PROBE_TEXT = " The FOX,  it's 42nd\n\tin line!? Voilà. ΟΔΟΣ e\u0301 \u0301x\x0b(a-b)\x0c漢字\r\nend. "


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``max_tokens``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. Returns ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (packed as
    `ID_TYPE` bytes). Only a document's last piece may be shorter than ``max_tokens``.

    A null or empty text produces one piece containing only ``end_id``. Duplicate rows produce
    duplicate pieces, and a null ``doc_id`` is passed through.
    """
    if max_tokens < 1:
        raise MappingError("a piece must hold at least one token")
    definition = Path(tokenizer_file).read_text("utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    end_marker = np.array([end_id], ID_TYPE).tobytes()
    bytes_per_piece = max_tokens * ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        encoder = broadcast.value.setdefault(
            "encoder", CachingEncoder(broadcast.value["definition"])
        )
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                encoded = [
                    ids + end_marker for ids in encoder.encode(batch["text"][chunk])
                ]
                row_indices, piece_indices, token_ids = zip(
                    *(
                        (
                            row_index,
                            start // bytes_per_piece,
                            ids[start : start + bytes_per_piece],
                        )
                        for row_index, ids in enumerate(encoded)
                        for start in range(0, len(ids), bytes_per_piece)
                    )
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(pa.array(row_indices)),
                        "piece": pa.array(piece_indices, pa.int32()),
                        "ids": pa.array(token_ids, pa.binary()),
                    }
                )
            release_memory()

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id bigint, piece int, ids binary"
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * max_tokens).alias("start"),
        (F.length("ids") / ID_TYPE.itemsize).cast("bigint").alias("length"),
        "ids",
    )


class CachingEncoder:
    """A tokenizer wrapper that caches the ids of short words when this does not change the output.

    Caching requires a tokenizer that drops whitespace, folds case and splits letters from
    punctuation, which is checked with a probe text. Other tokenizers receive the texts unchanged.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text, without adding special tokens."""
        return self._by_words(texts) if self._works_by_words else self._whole(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_by_words(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        all_bracketed = all(
            re.fullmatch(r"[<\[]\S*[>\]]", token.content) for token in added_tokens
        )
        probe = pa.array([_PROBE_TEXT])
        return all_bracketed and self._by_words(probe) == self._whole(probe)

    def _whole(self, texts: pa.Array) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        words = EncodedWords.of(texts)
        pretokens = EncodedWords.of(
            pc.replace_substring_regex(
                words.vocabulary, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
            )
        )
        vocabulary = pretokens.vocabulary
        normalized = pc.if_else(
            pc.utf8_is_alpha(vocabulary), pc.ascii_lower(vocabulary), vocabulary
        )
        ids = self._look_up(normalized.to_numpy(zero_copy_only=False).tolist())
        for level in (pretokens, words):
            ids = pc.binary_join(
                to_list_array(level.bounds, ids.take(level.codes)), b""
            )
        return ids.to_pylist()

    def _look_up(self, words: list[str]) -> pa.Array:
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS * 3 // 4))
        get_cached = self._known.get
        return pa.array(
            [get_cached(word) or self._learn(word) for word in words], pa.binary()
        )

    def _learn(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            # Fast path: no normalisation or pre-tokenization is needed, and these dominate the cost.
            ids = [token.id for token in self._tokenizer.model.tokenize(word)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word.encode()) <= _MAX_CACHED_WORD_BYTES:
            self._known[word] = packed
        return packed
