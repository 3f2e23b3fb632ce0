"""Language identification with a string kernel and kernel ridge regression.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share, normalized so that self-similarity is 1. A one-vs-rest regression is fitted for each
language on the kernel values against a few hundred landmark texts (Nyström's
method). N-grams are hashed into a fixed number of features, so kernels and scores are matrix
products, and the model's size does not depend on the corpus.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bulkframe.llm.sampling import sample_labelled_documents
from bulkframe.llm.texts import (
    to_list_array,
    count_per_segment,
    map_characters,
    bounds_to_segment_ids,
    text_udf,
    text_or_empty,
)
from bulkframe.sources.folders import save, temporary_steps

UNDETERMINED = "und"

_GAP, _LETTER = 1, 1 << 21
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MATMUL_BATCH_SIZE = 32


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hashes n-grams of up to ``max_length`` characters into ``2**bits`` binary features.

    Letters are lowercased, and each run of other characters collapses to a single separator.
    """

    max_length: int = 4
    bits: int = 16

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean feature vector per text, all false if the text has no letters."""
        padded = pa.array([f" {text} " for text in texts.to_pylist()], pa.string())
        char_codes, bounds = map_characters(padded, _encode_character)
        has_letters = count_per_segment(bounds, char_codes >= _LETTER) > 0
        keep_mask = (char_codes != _GAP) | (np.roll(char_codes, 1) != _GAP)
        keep_mask[bounds[:-1]] = True
        char_codes = char_codes[keep_mask]
        row_offsets = bounds_to_segment_ids(bounds)[keep_mask] << self.bits

        features = np.zeros(len(texts) << self.bits, bool)
        hashes = np.zeros(len(char_codes), np.uint32)
        for shift in range(min(self.max_length, len(char_codes))):
            ngram_count = len(char_codes) - shift
            hashes = (hashes[:ngram_count] + char_codes[shift:]) * _HASH_MULTIPLIER
            flat_indices = row_offsets[:ngram_count] + (hashes >> 32 - self.bits)
            features[flat_indices[row_offsets[:ngram_count] == row_offsets[shift:]]] = (
                True
            )
        features = features.reshape(len(texts), 1 << self.bits)
        features[~has_letters] = False
        return features


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose weights are landmark features times per-language coefficients."""

    languages: list[str]
    weights: np.ndarray
    spectrum: NgramFeaturizer

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        features = self.spectrum.presence(texts)
        raw_scores = _normalized_matmul(features, features, self.weights)
        can_predict = features.any(axis=1) & bool(self.languages)
        label_indices = raw_scores.argmax(axis=1) + 1 if self.languages else 0
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            np.where(can_predict, label_indices, 0)
        )
        scores = (
            raw_scores.max(axis=1, initial=0).clip(0, 1).astype(np.float64).round(4)
        )
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def fit_language_model(
    docs: DataFrame,
    landmarks: int = 256,
    ridge: float = 0.01,
    spectrum: NgramFeaturizer = NgramFeaturizer(),
    max_rows: int = 8000,
    max_bytes: int = 2**25,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``.

    Training uses a sample of whole documents capped at ``max_rows`` and ``max_bytes``. The sample
    and the ``landmarks`` are balanced across languages. Documents with no language or no letters
    are ignored; if none remain, the model has no languages.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    with temporary_steps():
        sample = sample_labelled_documents(docs, labels, max_rows, max_bytes)
        sample = save(sample.where(F.col("text").rlike(r"\p{L}")))
        rank_in_label = F.row_number().over(
            Window.partitionBy("label").orderBy(F.xxhash64("doc_id"))
        )
        landmark_docs = (
            sample.withColumn("turn", rank_in_label)
            .sort("turn", "label")
            .limit(landmarks)
        )
        landmark_features = spectrum.presence(
            landmark_docs.toArrow()["text"].combine_chunks()
        )
        if not len(landmark_features):
            return LanguageModel(
                [], np.zeros((landmark_features.shape[1], 0), np.float32), spectrum
            )
        active_columns = np.flatnonzero(landmark_features.any(axis=0))
        landmark_matrix = landmark_features[:, active_columns].T

        def compute_kernel_rows(texts: pa.Array) -> pa.Array:
            features = spectrum.presence(texts)
            values = (
                _normalized_matmul(
                    features, features[:, active_columns], landmark_matrix
                )
                / _row_norms(landmark_matrix.T).T
            )
            return to_list_array(
                np.arange(len(texts) + 1) * landmark_matrix.shape[1], values.ravel()
            )

        kernel_udf = text_udf(
            compute_kernel_rows, "array<float>", max_rows=4 * _MATMUL_BATCH_SIZE
        )
        rows = sample.select(
            "doc_id", "label", kernel_udf("text").alias("kernel")
        ).toArrow()

    rows = rows.sort_by("doc_id")
    languages, class_indices = np.unique(rows["label"].to_pylist(), return_inverse=True)
    sample_kernel = (
        rows["kernel"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    basis = landmark_matrix / _row_norms(landmark_features).T
    targets = np.eye(len(languages))[class_indices]
    coefficients = _fit_nystrom_ridge(basis.T @ basis, sample_kernel, targets, ridge)
    weights = np.zeros((landmark_features.shape[1], len(languages)), np.float32)
    weights[active_columns] = basis @ coefficients.astype(np.float32)
    return LanguageModel(languages.tolist(), weights, spectrum)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and its regression ``score``, clipped to [0, 1].

    Predictions use only the text. Null texts and texts without letters get ``und`` with score 0, as
    do all texts if the model has no languages. Ties go to the language that sorts first. All rows
    are preserved, including duplicates, and existing columns with these two names are overwritten.
    """
    predict_udf = text_udf(
        model.predict, "lang_pred string, score double", max_rows=_MATMUL_BATCH_SIZE
    )
    prediction = predict_udf(text_or_empty())
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def _encode_character(character: str) -> int:
    if character.isalpha():
        return _LETTER | ord(character.lower()[0])
    return ord(character) if unicodedata.category(character).startswith("M") else _GAP


def _row_norms(features: np.ndarray) -> np.ndarray:
    counts = np.array([np.count_nonzero(row) for row in features], np.float32)
    return np.sqrt(np.maximum(counts, 1))[:, None]


def _normalized_matmul(
    features: np.ndarray, feature_subset: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Return ``feature_subset @ matrix`` divided by the L2 row norms of the full ``features``."""
    return (
        feature_subset.astype(np.float32)
        @ matrix.astype(np.float32, copy=False)
        / _row_norms(features)
    )


def _fit_nystrom_ridge(
    landmark_kernel: np.ndarray,
    sample_kernel: np.ndarray,
    targets: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Solve for the landmark coefficients, whitening first to tolerate duplicate landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    above_tolerance = eigenvalues > 1e-6 * eigenvalues.max()
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = sample_kernel @ whitening
    regularized_gram = features.T @ features + ridge * np.eye(whitening.shape[1])
    return whitening @ np.linalg.solve(regularized_gram, features.T @ targets)
