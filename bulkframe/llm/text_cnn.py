"""A small convolutional text classifier in NumPy (based on Kim, 2014).

Each word vector is the sum of two hashed embeddings, one for the word and one for its prefix, so
unseen inflections share a feature with related words. Filters of several widths slide over the
text. Each is max-pooled globally and over fixed-length regions. The mean of the region maxima
distinguishes a consistently toxic text from a long one with an isolated toxic word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bulkframe.llm.texts import (
    EncodedWords,
    sizes_to_bounds,
    hash_words,
    bounds_to_segment_ids,
)

_FEATURES_PER_WORD = 2
_EVIDENCE_NOISE_LEVEL = 0.5
_REGIONS_PER_BATCH = 2**9


@dataclass(frozen=True)
class TextCnnConfig:
    """Network architecture and training hyperparameters.

    Only hash buckets that occur in at least ``min_texts`` training texts get an embedding, limited
    to the ``max_embeddings`` most predictive of the label. All others map to the zero vector.
    """

    hash_bits: int = 24
    stem_letters: int = 5
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    region_words: int = 32
    min_texts: int = 2
    max_embeddings: int = 2**16
    steps: int = 250
    batch_texts: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.002
    word_dropout: float = 0.3
    seed: int = 0

    def buckets(self, texts: pa.Array) -> tuple[np.ndarray, EncodedWords]:
        """Return the word and stem hash buckets per vocabulary entry, and the encoded words."""
        words = EncodedWords.of(texts).folded()
        stems = pc.utf8_slice_codeunits(
            words.vocabulary, 0, self.stem_letters
        ).dictionary_encode()
        hashes = [
            hash_words(words.vocabulary),
            ~hash_words(stems.dictionary)[stems.indices],
        ]
        return (np.stack(hashes, axis=1) >> 64 - self.hash_bits).astype(np.int32), words


@dataclass
class TextCnn:
    """A text CNN and its weights.

    ``known`` lists the sorted hash buckets that have a row in ``embeddings``, starting at row 1.
    ``kernels`` concatenates the filters of all widths, zero-padded to the maximum width.
    """

    design: TextCnnConfig
    known: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    readout: np.ndarray
    intercept: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text. Texts without words score 0."""
        buckets, words = self.design.buckets(texts)
        regions, bounds = self.regions(self.rows_of(buckets)[words.codes], words.bounds)
        batches = np.split(
            regions, range(_REGIONS_PER_BATCH, len(regions), _REGIONS_PER_BATCH)
        )
        maxima = np.concatenate(
            [self._convolve(batch)[1].max(axis=1) for batch in batches]
        )
        probs = self._probabilities(_pool(np.maximum(maxima, 0), bounds))
        return pa.array(np.where(np.diff(words.bounds) > 0, probs.round(5), 0.0))

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Map hash buckets to embedding rows. Unknown buckets map to row 0, the zero vector."""
        rows = np.searchsorted(self.known, buckets, "right").astype(np.int32)
        return np.where(np.append(-1, self.known)[rows] == buckets, rows, 0)

    def regions(
        self, rows: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into regions that overlap by the maximum filter width minus one.

        Returns the regions and their bounds per text.
        """
        length = self.design.region_words
        overlap = len(self.kernels) - 1
        region_bounds = sizes_to_bounds(np.maximum(-(-np.diff(bounds) // length), 1))
        text_ids = bounds_to_segment_ids(region_bounds)
        starts = (
            bounds[text_ids]
            + (np.arange(len(text_ids)) - region_bounds[text_ids]) * length
        )
        positions = starts[:, None] + np.arange(length + overlap)
        padded = np.concatenate([rows, np.zeros((1, _FEATURES_PER_WORD), rows.dtype)])
        return (
            padded.take(
                np.where(positions < bounds[text_ids + 1, None], positions, -1), 0
            ),
            region_bounds,
        )

    def gradients(
        self, regions: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the mean log loss of a batch and its gradients, keyed by parameter name."""
        windows, activations = self._convolve(regions)
        max_indices = activations.argmax(axis=1)[:, None]
        maxima = np.maximum(
            np.take_along_axis(activations, max_indices, axis=1)[:, 0], 0
        )
        features = _pool(maxima, bounds)
        probs = self._probabilities(features)
        grad_logits = (probs - labels) / len(labels)

        text_ids = bounds_to_segment_ids(bounds)
        grad_global_max, grad_mean = np.split(
            np.outer(grad_logits, self.readout), 2, axis=1
        )
        is_global_max = maxima == features[text_ids, : maxima.shape[1]]
        grad_maxima = (grad_global_max / np.add.reduceat(is_global_max, bounds[:-1]))[
            text_ids
        ] * is_global_max
        grad_maxima += (grad_mean / np.diff(bounds)[:, None])[text_ids]
        grad_maxima *= maxima > 0
        grad_activations = np.zeros_like(activations)
        np.put_along_axis(grad_activations, max_indices, grad_maxima[:, None], axis=1)
        grad_activations = grad_activations.reshape(len(windows), -1)

        loss = -np.log(np.where(labels == 1, probs, 1 - probs) + 1e-12).mean()
        return loss, {
            "embeddings": self._embedding_gradient(regions, grad_activations),
            "kernels": (windows.T @ grad_activations).reshape(self.kernels.shape)
            * _build_kernel_mask(self.design),
            "biases": grad_maxima.sum(axis=0),
            "readout": grad_logits @ features,
            "intercept": grad_logits.sum(keepdims=True),
        }

    def _convolve(self, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = self.design.region_words
        vectors = sum(
            self.embeddings.take(regions[..., feature_index], 0)
            for feature_index in range(_FEATURES_PER_WORD)
        )
        shifted = [
            vectors[:, shift : shift + length] for shift in range(len(self.kernels))
        ]
        windows = np.concatenate(shifted, axis=2).reshape(len(regions) * length, -1)
        activations = windows @ self.kernels.reshape(windows.shape[1], -1) + self.biases
        return windows, activations.reshape(len(regions), length, -1)

    def _embedding_gradient(
        self, regions: np.ndarray, grad_activations: np.ndarray
    ) -> np.ndarray:
        length = self.design.region_words
        grad_vectors = np.zeros((self.design.dimensions, *regions.shape[:2]))
        for shift, kernel in enumerate(self.kernels):
            grad_windows = (kernel @ grad_activations.T).reshape(
                -1, len(regions), length
            )
            grad_vectors[..., shift : shift + length] += grad_windows
        region_ids, positions, feature_indices = np.nonzero(regions)
        rows = regions[region_ids, positions, feature_indices]
        num_embeddings = len(self.embeddings)
        return np.stack(
            [
                np.bincount(rows, grad, num_embeddings)
                for grad in grad_vectors[:, region_ids, positions]
            ],
            1,
        )

    def _probabilities(self, features: np.ndarray) -> np.ndarray:
        return (
            1
            + np.tanh((features.astype(np.float64) @ self.readout + self.intercept) / 2)
        ) / 2


def train(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    config: TextCnnConfig = TextCnnConfig(),
) -> TextCnn:
    """Train a network with Adam. Each example holds the `TextCnnConfig.buckets` of a text's words.

    Training is skipped unless both classes are present. In that case every score is the smoothed
    proportion of label 1, which is below 0.5 unless only that label occurs.
    """
    rng = np.random.default_rng(config.seed)
    model = _initialize_model(examples, labels, config, rng)
    if len(set(labels.tolist())) < 2:
        return model
    lengths = np.array([len(example) for example in examples])
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for step in range(1, config.steps + 1):
        batch_indices = rng.integers(len(examples), size=config.batch_texts)
        rows = model.rows_of(np.concatenate([examples[i] for i in batch_indices]))
        rows[rng.random(len(rows)) < config.word_dropout, 0] = 0
        regions, bounds = model.regions(rows, sizes_to_bounds(lengths[batch_indices]))
        _, gradients = model.gradients(regions, bounds, labels[batch_indices])
        for name, gradient in gradients.items():
            first_moment, second_moment = moments.get(name, (0, 0))
            gradient = gradient.astype(np.float32)
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.99 * second_moment + 0.01 * gradient**2
            moments[name] = first_moment, second_moment
            learning_rate = (
                config.embedding_rate if name == "embeddings" else config.learning_rate
            )
            learning_rate *= (
                (1 - step / config.steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            )
            getattr(model, name)[...] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-4)
            )
    return model


def _initialize_model(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    config: TextCnnConfig,
    rng: np.random.Generator,
) -> TextCnn:
    """Create a model with embeddings initialised from each bucket's evidence for label 1.

    Word and stem features each use one dimension. With random embeddings, max pooling overfits to
    rare words in the training texts long before it finds the few that they have in common.
    """
    is_positive = labels == 1
    evidence_by_feature = [
        _compute_bucket_evidence(examples, is_positive, feature_index, config.min_texts)
        for feature_index in range(_FEATURES_PER_WORD)
    ]
    buckets, evidence = map(np.concatenate, zip(*evidence_by_feature))
    feature_indices = np.repeat(
        np.arange(_FEATURES_PER_WORD),
        [len(feature_buckets) for feature_buckets, _ in evidence_by_feature],
    )
    top_indices = np.argsort(-evidence, kind="stable")[: config.max_embeddings]
    known_buckets, rows = np.unique(buckets[top_indices], return_inverse=True)
    embeddings = np.zeros((len(known_buckets) + 1, config.dimensions), np.float32)
    embeddings[rows + 1, feature_indices[top_indices]] = evidence[top_indices]

    kernel_mask = _build_kernel_mask(config)
    num_filters = kernel_mask.shape[2]
    kernels = (
        rng.normal(0, 0.3, (len(kernel_mask), config.dimensions, num_filters))
        * kernel_mask
    )
    prior_odds = (is_positive.sum() + 0.5) / ((~is_positive).sum() + 1)
    weights = (
        kernels,
        np.zeros(num_filters),
        np.zeros(2 * num_filters),
        np.log([prior_odds]),
    )
    return TextCnn(
        config,
        known_buckets,
        embeddings,
        *(weight.astype(np.float32) for weight in weights),
    )


def _compute_bucket_evidence(
    examples: Sequence[np.ndarray],
    is_positive: np.ndarray,
    feature_index: int,
    min_texts: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return buckets and their log ratio of observed to expected positive document frequency.

    The expected frequency is estimated from the negative examples.
    """
    empty = [np.zeros(0, np.int32)]
    buckets_per_text = [np.unique(example[:, feature_index]) for example in examples]
    buckets, doc_counts = np.unique(
        np.concatenate(empty + buckets_per_text), return_counts=True
    )
    positive_buckets = np.sort(
        np.concatenate(
            empty + [buckets_per_text[i] for i in np.flatnonzero(is_positive)]
        )
    )
    positive_counts = np.diff(
        np.searchsorted(positive_buckets, buckets, "right"), prepend=0
    )
    negative_counts = doc_counts - positive_counts
    expected = (
        (negative_counts + 1) * positive_counts.sum() / max(negative_counts.sum(), 1)
    )
    # Subtract one standard error to discount buckets that a few positive texts share by chance.
    evidence = (
        np.log((positive_counts - np.sqrt(positive_counts) + 1) / (expected + 1))
        - _EVIDENCE_NOISE_LEVEL
    )
    evidence = np.maximum(evidence, 0)
    return buckets[doc_counts >= min_texts], evidence[doc_counts >= min_texts]


def _build_kernel_mask(config: TextCnnConfig) -> np.ndarray:
    """Return a mask of the window positions that fall within each filter's width."""
    return np.arange(max(config.widths))[:, None, None] < np.repeat(
        config.widths, config.filters
    )


def _pool(maxima: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    global_max = np.maximum.reduceat(maxima, bounds[:-1])
    mean = np.add.reduceat(maxima, bounds[:-1]) / np.diff(bounds)[:, None]
    return np.hstack([global_max, mean])
