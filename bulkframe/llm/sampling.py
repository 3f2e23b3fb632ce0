"""Fold assignment for held-out evaluation and size-limited sampling for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bulkframe.llm.texts import text_or_empty
from bulkframe.operators.joins import skew_join
from bulkframe.sources.folders import save

_HASH_RANGE = 2**53


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Check whether a row is in the fold, by CRC-32 of ``doc_id`` as a string. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Draw a class-balanced sample of at most ``max_rows`` documents and ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and ``label``. Returns ``doc_id``, the full ``text`` and ``label``.

    Classes are interleaved so that rare ones are represented, and each class is ordered by a hash
    of the id. Null labels and ids are dropped, and texts are deduplicated per label. Only sampled
    texts are shuffled.
    """
    text_bytes = F.octet_length(text_or_empty())
    text_hash = F.xxhash64(text_or_empty())
    candidates = save(
        docs.select("doc_id", text_bytes.alias("bytes"), text_hash.alias("text_hash"))
        .where(F.col("bytes") <= max_bytes)
        .join(labels.select("doc_id", "label").dropna().distinct(), "doc_id")
        .groupBy("text_hash", "bytes", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    class_counts = candidates.groupBy("label").agg(F.count("*").alias("members"))
    # A uniform value times the class size approximates the document's rank within its class.
    approx_rank = (
        F.pmod(F.xxhash64("doc_id"), _HASH_RANGE) / _HASH_RANGE * F.col("members")
    )
    sort_keys = ("turn", "doc_id")
    ranked = (
        skew_join(candidates, class_counts, "label")
        .withColumn("turn", approx_rank)
        .sort(*sort_keys)
        .limit(max_rows)
    )
    within_budget = F.sum("bytes").over(Window.orderBy(*sort_keys)) <= max_bytes
    sampled = (
        ranked.withColumn("fits", within_budget).where("fits").select("doc_id", "label")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(F.broadcast(sampled), "doc_id").distinct()
