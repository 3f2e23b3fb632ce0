"""Helpers for text columns and for processing word and character arrays within a task."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited only by these six whitespace characters.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process text in chunks of this size to limit the size of intermediate arrays.
CHUNK_BYTES = 2**20
CHUNK_ROWS = 2**12


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def iter_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield slices within the byte and row limits. An oversized text gets its own slice."""
    byte_offsets = sizes_to_bounds(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Release unused Arrow memory, which a worker would otherwise retain between tasks."""
    pa.default_memory_pool().release_unused()


def text_udf(
    func: Callable[..., pa.Array], return_type: str, **chunk_limits: int
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to chunks of a text column and any extra columns.

    See `iter_chunks` for the chunk limits.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunks(columns[0], **chunk_limits)
        results = [func(*(column[chunk] for column in columns)) for chunk in chunks]
        release_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to bounds: each start offset, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def count_per_segment(bounds: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def to_list_array(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts and return a flat array of words and their bounds per text."""
    parts = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_nonempty),
        sizes_to_bounds(is_nonempty)[parts.offsets.to_numpy()],
    )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: text ``n`` is ``vocabulary[codes[bounds[n]:bounds[n + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split non-null texts into words and dictionary-encode them."""
        words, bounds = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def folded(self) -> EncodedWords:
        """Return the words lowercased and stripped of leading and trailing punctuation."""
        normalized = pc.ascii_trim(pc.utf8_lower(self.vocabulary), string.punctuation)
        encoded = normalized.dictionary_encode()
        return EncodedWords(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.bounds
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        text_ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return np.flatnonzero(np.arange(len(self.codes)) + width <= text_ends)

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by the windows that begin at ``starts``."""
        deltas = np.zeros(len(self.codes) + 1, np.int32)
        deltas[starts] += 1
        deltas[starts + width] -= 1
        return np.cumsum(deltas[:-1]) > 0


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across processes."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def map_characters(
    texts: pa.Array, func: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Map every character through ``func`` and return the results and their bounds per text.

    ``func`` is called once per distinct character.
    """
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    counts = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), np.uint32)
    lookup[distinct_code_points] = [
        func(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup[code_points], sizes_to_bounds(pc.utf8_length(texts).to_numpy())
