"""Quality filtering based on text statistics and divergence from a per-language reference.

Each text is summarized by two histograms: character classes, and its language's most frequent words
with one bin for all others. A language's reference distribution is a trimmed mean of these over its
distinct texts that pass the base rules, making it robust to duplicates, very long texts and
outliers. A text is rejected if its Jensen-Shannon distance from the reference is too large to be
explained by sampling noise at its length.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bulkframe.errors import InputError
from bulkframe.functions.columns import all_of
from bulkframe.llm.texts import (
    WHITESPACE,
    EncodedWords,
    to_list_array,
    iter_chunks,
    count_per_segment,
    map_characters,
    bounds_to_segment_ids,
    text_udf,
    text_or_empty,
)
from bulkframe.sources.folders import save

SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "space",
    "symbol",
    "lower",
    "upper",
    "caseless",
    "digit",
    "stop",
    "other",
)
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Every language's top words are serialized with each task, so cap the number of languages.
MAX_LANGUAGES = 10_000

_PUNCTUATION = ".,;:'\"-()"
_REPEAT_WINDOW = 3
_ROUND_DIGITS = 6
_HISTOGRAM_SCHEMA = "n_chars bigint, chars array<bigint>, words array<bigint>"
_PROFILE_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in COUNT_COLUMNS), _HISTOGRAM_SCHEMA]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a text.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. Otherwise each distance (0 to 1) must
    not exceed its threshold plus the expected sampling noise for that number of observations.

    A language has a reference only if at least ``min_reference_texts`` texts pass the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.18
    max_word_distance: float = 0.18
    common_words: int = 32
    min_reference_texts: int = 10


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and apply ``rules`` to rows with ``doc_id``, ``text`` and ``lang``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line), ``n_repeat_words``, ``base_failed``, ``kept``,
    ``char_distance`` and ``word_distance``.

    Null or empty text has counts of 0 and fails. Distances are null if the text is shorter than
    ``min_words`` or its language has no reference, in which case only the base rules apply. Texts
    with a null ``lang`` share a character reference and have no word reference. Duplicate rows and
    rows with a null ``doc_id`` are preserved.
    """
    texts = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.coalesce("lang", F.lit("")).alias("lang"),
    )
    top_words = _top_words_by_language(
        texts.where(F.col("lang") != ""), rules.common_words
    )

    def profile_chunk(chunk: pa.Array, languages: pa.Array) -> pa.Array:
        return _profile_texts(chunk, languages, top_words, rules.common_words)

    metrics = text_udf(profile_chunk, _PROFILE_SCHEMA)("text", "lang").alias("measured")
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    profiles = save(
        texts.select("doc_id", "lang", F.xxhash64("text").alias("text_hash"), metrics)
        .select("doc_id", "lang", "text_hash", "measured.*")
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
    )

    scored = _with_distances(
        profiles, _build_reference_distributions(profiles, rules), rules
    )
    checks = [~F.col("base_failed")]
    for kind, threshold in (
        ("char", rules.max_char_distance),
        ("word", rules.max_word_distance),
    ):
        # Square root of the expected divergence between a sample and its source distribution.
        sampling_noise = F.sqrt(
            F.try_divide(F.size(f"{kind}s") - 1, 8 * math.log(2) * F.col(f"n_{kind}s"))
        )
        checks.append(
            F.coalesce(
                F.col(f"{kind}_distance") <= threshold + sampling_noise, F.lit(True)
            )
        )
    passes_checks = all_of(checks).alias("kept")
    return scored.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_checks,
        "char_distance",
        "word_distance",
    )


def _top_words_by_language(texts: DataFrame, top_k: int) -> dict[str, pa.Array]:
    """Return the ``top_k`` most frequent words per language, breaking ties lexicographically."""
    partial_counts = texts.select("text", "lang").mapInArrow(
        _count_words_by_language, "lang string, word string, n bigint"
    )
    totals = (
        partial_counts.where(F.col("word") != "")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top_words = totals.withColumn("rank", rank).where(F.col("rank") <= top_k)
    word_lists = top_words.groupBy("lang").agg(F.sort_array(F.collect_list("word")))
    rows = word_lists.sort("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise InputError("too_many_languages", "lang")
    return {language: pa.array(words) for language, words in rows}


def _count_words_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_chunks(texts, max_bytes=2**22):
                words = EncodedWords.of(texts[chunk]).folded()
                counts = np.bincount(words.codes)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "word": words.vocabulary,
                        "n": counts,
                    }
                )


def _build_reference_distributions(
    profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute per-language means, then recompute them over the inliers to reduce outlier bias."""
    valid_profiles = profiles.where(~F.col("base_failed") & (F.col("n_words") > 0))
    distinct_profiles = valid_profiles.select(
        "lang", "text_hash", "chars", "words", "n_chars", "n_words"
    ).distinct()
    initial_means = _mean_distributions(distinct_profiles, rules).where(
        F.col("texts") >= rules.min_reference_texts
    )
    scored = save(
        _with_distances(distinct_profiles, initial_means, rules).drop("word_distance")
    )
    mean_distances = scored.groupBy("lang").agg(
        F.round(F.avg("char_distance"), _ROUND_DIGITS).alias("spread")
    )
    inliers = scored.join(F.broadcast(mean_distances), "lang").where(
        "char_distance <= spread"
    )
    return _mean_distributions(inliers, rules)


def _mean_distributions(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    def average_frequencies(histogram: str, n_bins: int) -> Column:
        return F.array(
            *(
                F.avg(F.col(histogram)[i] / F.col(f"n_{histogram}"))
                for i in range(n_bins)
            )
        )

    return profiles.groupBy("lang").agg(
        F.count("*").alias("texts"),
        average_frequencies("chars", len(CHARACTER_CLASSES)).alias("usual_chars"),
        F.when(
            F.col("lang") != "", average_frequencies("words", rules.common_words + 1)
        ).alias("usual_words"),
    )


def _with_distances(
    profiles: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    def compute_distance(histogram: str) -> Column:
        distance = _jensen_shannon_distance(
            *map(F.col, (histogram, f"n_{histogram}", f"usual_{histogram}"))
        )
        return F.when(
            F.col("n_words") >= max(rules.min_words, 1),
            F.round(distance, _ROUND_DIGITS),
        )

    # Safe to broadcast: at most one reference per language, bounded by `MAX_LANGUAGES`.
    return profiles.join(F.broadcast(references), "lang", "left").select(
        *profiles.columns,
        compute_distance("chars").alias("char_distance"),
        compute_distance("words").alias("word_distance"),
    )


def _jensen_shannon_distance(
    counts: Column, total_count: Column, reference: Column
) -> Column:
    """Return the square root of the base-2 divergence: 0 if identical and 1 if disjoint."""

    def compute_term(count: Column, q: Column) -> Column:
        p = count / total_count
        p_term, q_term = (
            F.when(s > 0, s * F.log2(2 * s / (p + q))).otherwise(0.0) for s in (p, q)
        )
        return (p_term + q_term) / 2

    terms = F.zip_with(counts, reference, compute_term)
    return F.sqrt(F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)))


def _profile_texts(
    texts: pa.Array, languages: pa.Array, top_words: Mapping[str, pa.Array], top_k: int
) -> pa.StructArray:
    words = EncodedWords.of(texts)
    classes, character_bounds = map_characters(texts, _classify_character)
    char_counts = _histograms(character_bounds, classes, len(CHARACTER_CLASSES))
    word_bins = _common_word_bins(words.folded(), languages, top_words, top_k)
    columns = {
        "n_words": np.diff(words.bounds),
        "word_chars": char_counts.sum(axis=1)
        - char_counts[:, CHARACTER_CLASSES.index("space")],
        "n_symbols": char_counts[:, CHARACTER_CLASSES.index("symbol")],
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in texts.to_pylist()]
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_chars": char_counts.sum(axis=1),
        "chars": _rows_as_lists(char_counts),
        "words": _rows_as_lists(_histograms(words.bounds, word_bins, top_k + 1)),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    class_matches = (
        character in WHITESPACE,
        character in SYMBOLS,
        category == "Ll",
        category == "Lu",
        category[0] in "LM",
        category[0] == "N",
        character in _PUNCTUATION,
        True,
    )
    return class_matches.index(True)


def _common_word_bins(
    words: EncodedWords,
    languages: pa.Array,
    top_words: Mapping[str, pa.Array],
    oov_bin: int,
) -> np.ndarray:
    languages = languages.dictionary_encode()
    word_language_codes = languages.indices.to_numpy()[
        bounds_to_segment_ids(words.bounds)
    ]
    bin_ids = np.full(len(words.codes), oov_bin)
    for code, language in enumerate(languages.dictionary.to_pylist()):
        if language in top_words:
            vocab_bins = (
                pc.index_in(words.vocabulary, top_words[language])
                .fill_null(oov_bin)
                .to_numpy()
            )
            language_mask = word_language_codes == code
            bin_ids[language_mask] = vocab_bins[words.codes[language_mask]]
    return bin_ids


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words in repeated n-grams per text, pruning unique prefixes one word at a time."""
    starts = words.window_starts(_REPEAT_WINDOW)
    group_ids = bounds_to_segment_ids(words.bounds)[starts]
    for offset in range(_REPEAT_WINDOW):
        keys = group_ids << 32 | words.codes[starts + offset]
        _, group_ids, group_sizes = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        is_repeated = group_sizes[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    return count_per_segment(words.bounds, words.covered(starts, _REPEAT_WINDOW))


def _histograms(bounds: np.ndarray, bin_ids: np.ndarray, n_bins: int) -> np.ndarray:
    flat_indices = bounds_to_segment_ids(bounds) * n_bins + bin_ids
    return np.bincount(flat_indices, minlength=(len(bounds) - 1) * n_bins).reshape(
        -1, n_bins
    )


def _rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())
