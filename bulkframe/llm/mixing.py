"""Mix sources with temperature sampling, drawing shuffled blocks up to a token budget.

A source with fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``: 1 keeps
the natural distribution and 0 makes it uniform. Lowering the exponent increases both the entropy of
the mix and the number of epochs over the smallest source, so either bound can be met by bisection.

Each source is hash-partitioned into blocks of roughly equal size. Every epoch reads a source's
blocks in a new pseudo-random order until its quota is reached. A task only sorts at block level, so
sources can be arbitrarily large.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bulkframe.errors import MappingError
from bulkframe.functions.columns import ceil_div
from bulkframe.llm.texts import WORD_PATTERN, text_or_empty
from bulkframe.operators.joins import skew_join
from bulkframe.operators.positions import running_total
from bulkframe.sources.folders import save

BLOCK_TOKENS = 2**16

_BISECTION_STEPS = 50
_SHUFFLE_SLOTS = 2**28


@dataclass(frozen=True)
class MixTarget:
    """Entropy, epoch and budget constraints for a mix.

    ``entropy_bits`` is the minimum entropy of the weights. If unset, ``evenness`` interpolates the
    target between the natural entropy (0) and that of uniform weights (1). No source is sampled for
    more than ``max_epochs`` epochs, even if that means missing the entropy target.

    ``budget_tokens`` is the size of the mix. It defaults to the corpus size, capped at what
    ``max_epochs`` allows at the target entropy.

    The smallest sources, which together hold less than ``minor_share`` of the tokens, constrain
    neither budget nor exponent; otherwise a single outlier document could shrink the mix to almost
    nothing. They are capped at ``max_epochs``, and their excess weight goes to the other sources.
    """

    entropy_bits: float | None = None
    evenness: float = 0.75
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    minor_share: float = 0.01

    def __post_init__(self) -> None:
        if not (0 <= self.evenness <= 1 and 0 <= self.minor_share <= 1):
            raise MappingError("evenness and minor_share must be from 0 to 1")
        if self.max_epochs <= 0 or (self.budget_tokens or 0) < 0:
            raise MappingError("epochs and budget must be positive")


@dataclass(frozen=True)
class Mix:
    """The source weights and sampled documents of a mix.

    ``sources`` has ``source``, ``source_tokens``, ``weight`` and ``quota`` (its share of the token
    budget). ``draws`` has a row for each time a document is sampled: ``doc_id``, ``source``,
    ``n_tokens``, ``weight``, ``epoch`` (zero-based), ``block`` and ``progress``. When ordered by
    ``progress``, which runs from 0 to 1, any contiguous range of draws follows the source weights.
    """

    exponent: float
    budget_tokens: int
    sources: DataFrame
    draws: DataFrame


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> Mix:
    """Compute a temperature-scaled weight for each ``source`` and sample documents accordingly.

    ``tokens`` is a document's token count, clamped to at least 1. It defaults to the word count
    plus an end-of-document token, so null or empty text counts as 1. A document is sampled if its
    midpoint falls within its source's quota. Each source is therefore within half a document of
    its quota, and the sample counts of its documents differ by at most one.

    Null is treated as a separate source. Rows are deduplicated, and those with a null ``doc_id``
    dropped. Raises `MappingError` if the budget exceeds ``max_epochs`` times the corpus size.
    """
    if tokens is None:
        tokens = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)) + 1
    n_tokens = F.greatest(tokens.cast("bigint"), F.lit(1)).alias("n_tokens")
    doc_sizes = save(
        docs.dropna(subset=["doc_id"]).select("doc_id", "source", n_tokens).distinct()
    )
    # Nulls never match in a join, so JSON-encode the source to get a null-safe join key.
    doc_sizes = doc_sizes.withColumn("name", F.to_json(F.array("source")))
    totals = save(
        doc_sizes.groupBy("name", "source").agg(
            F.sum("n_tokens").alias("source_tokens")
        )
    )

    # Safe to collect: n tokens give fewer than sqrt(2n) distinct totals for any number of sources.
    histogram = (
        totals.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    exponent, scale, budget = _solve_mix(
        *(column.to_numpy() for column in histogram.columns), target
    )
    max_tokens = F.col("source_tokens") * target.max_epochs
    weight = F.least(
        F.pow("source_tokens", exponent) / scale, max_tokens / max(budget, 1)
    )
    quota = F.least(F.round(weight * budget), F.floor(max_tokens))
    sources = totals.select(
        "*", weight.alias("weight"), quota.cast("bigint").alias("quota")
    )
    return Mix(
        exponent,
        budget,
        sources.drop("name"),
        _sample_documents(doc_sizes, sources, block_tokens, seed),
    )


def _solve_mix(
    sizes: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> tuple[float, float, int]:
    """Return the exponent, weight normalizer and token budget. ``sizes`` must be ascending."""
    if not len(sizes):
        return 1.0, 1.0, 0
    corpus_tokens = int(sizes @ source_counts)
    max_tokens = target.max_epochs * sizes
    limiting_index = np.searchsorted(
        np.cumsum(sizes * source_counts), target.minor_share * corpus_tokens
    )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ source_counts)

    def entropy(exponent: float) -> float:
        return (
            -(compute_weights(exponent) * np.log2(compute_weights(exponent)))
            @ source_counts
        )

    def compute_max_budget(exponent: float) -> int:
        quotas = (
            max_tokens[limiting_index] * (sizes / sizes[limiting_index]) ** exponent
        )
        return round(np.minimum(quotas, max_tokens) @ source_counts)

    target_entropy = target.entropy_bits
    if target_entropy is None:
        target_entropy = entropy(1.0) + target.evenness * (
            math.log2(source_counts.sum()) - entropy(1.0)
        )
    exponent = _bisect(lambda x: entropy(x) >= target_entropy - 1e-12, 0.0, towards=1.0)

    budget = target.budget_tokens
    if budget is None:
        budget = min(corpus_tokens, compute_max_budget(exponent))
    elif budget > compute_max_budget(1.0):
        raise MappingError("the budget is more than max_epochs times the corpus")
    exponent = _bisect(lambda x: compute_max_budget(x) >= budget, 1.0, towards=exponent)

    raw_weights = sizes**exponent
    max_weights = max_tokens / max(budget, 1)
    scale = _bisect(
        lambda x: np.minimum(raw_weights / x, max_weights) @ source_counts >= 1 - 1e-12,
        raw_weights[limiting_index] / max_weights[limiting_index],
        towards=raw_weights @ source_counts,
    )
    return exponent, float(scale), budget


def _bisect(
    predicate: Callable[[float], bool], feasible: float, towards: float
) -> float:
    """Return the value closest to ``towards`` that satisfies a monotonic ``predicate``."""
    if predicate(towards):
        return towards
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + towards) / 2
        feasible, towards = (
            (midpoint, towards) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def _sample_documents(
    doc_sizes: DataFrame, sources: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    source_tokens = F.col("source_tokens")
    quota = F.col("quota")
    n_tokens = F.col("n_tokens")
    block_id = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id"), ceil_div(source_tokens, block_tokens)
    )
    eligible_docs = skew_join(
        doc_sizes, sources.where(quota > 0).drop("source"), "name"
    )
    epochs = F.sequence(F.lit(0), ceil_div(quota, source_tokens).cast("int") - 1)
    candidates = save(
        eligible_docs.select(
            "*", block_id.alias("block"), F.explode(epochs).alias("epoch")
        )
    )

    block_keys = ["name", "epoch", "block"]
    block_sizes = candidates.groupBy(block_keys).agg(F.sum(n_tokens).alias("size"))
    sort_key = F.pmod(F.xxhash64(F.lit(seed), *block_keys), _SHUFFLE_SLOTS)
    block_offsets = running_total(
        block_sizes, F.col("size"), [sort_key], block_keys[:2], ties=[F.col("block")]
    )

    block_window = Window.partitionBy(block_keys).orderBy(
        F.xxhash64(F.lit(seed), "epoch", "doc_id"), "doc_id"
    )
    with_offsets = candidates.withColumn(
        "through", F.sum(n_tokens).over(block_window)
    ).join(block_offsets, block_keys)
    end_offset = F.col("epoch") * source_tokens + F.col("before") + F.col("through")
    progress = (end_offset - n_tokens / 2) / quota
    return with_offsets.where(progress < 1).select(
        "doc_id",
        "source",
        "n_tokens",
        "weight",
        "epoch",
        "block",
        progress.alias("progress"),
    )
