"""Score documents for toxicity with a CNN classifier and flag them using per-language thresholds.

The model (`text_cnn`) is trained on a bounded sample and uses only the text as input. Its
confidence varies by language, so the rejection threshold is then calibrated for each language on
all labelled documents.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkframe.llm.sampling import sample_labelled_documents
from bulkframe.llm.text_cnn import TextCnnConfig, TextCnn, train
from bulkframe.llm.texts import to_list_array, text_udf, text_or_empty
from bulkframe.operators.joins import skew_join
from bulkframe.sources.folders import save, temporary_steps

DEFAULT_THRESHOLD = 0.5

# Candidate thresholds are integer percentages in this range.
_LOWEST, _HIGHEST = 10, 90


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TextCnnConfig = TextCnnConfig(),
    max_rows: int = 8000,
    max_bytes: int = 2**25,
) -> TextCnn:
    """Train a classifier on document text and ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    The training sample has at most ``max_rows`` untruncated documents and ``max_bytes`` in total,
    with balanced classes where possible. Null labels and labels with no matching document are
    ignored. If there are no toxic examples, the model scores every text below 0.5.
    """

    def hash_tokens(texts: pa.Array) -> pa.Array:
        buckets, words = config.buckets(texts)
        return to_list_array(
            words.bounds * buckets.shape[1], buckets[words.codes].ravel()
        )

    with temporary_steps():
        sample = sample_labelled_documents(docs, _known(labels), max_rows, max_bytes)
        buckets = text_udf(hash_tokens, "array<int>")("text").alias("buckets")
        rows = sample.select("doc_id", "label", buckets).toArrow().sort_by("doc_id")
    examples = [
        doc_buckets.values.to_numpy().reshape(-1, 2) for doc_buckets in rows["buckets"]
    ]
    return train(examples, rows["label"].to_numpy(), config)


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add or replace the ``score`` column (0 to 1). Null text or text with no words scores 0."""
    return docs.withColumn("score", text_udf(model.scores, "double")(text_or_empty()))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Return the score ``threshold`` for each ``lang`` that maximizes F1 on its labelled documents.

    Ties go to the threshold closest to 0.5, then to the lower one. Languages with fewer than
    ``min_examples`` documents in either class are omitted.
    """
    toxic = F.col("toxic")
    clean = F.col("clean")
    percent = F.col("percent")
    histogram = (
        scored.select("doc_id", "lang", F.floor(F.col("score") * 100).alias("reached"))
        .where(F.col("lang").isNotNull())
        .join(_known(labels), "doc_id")
        .groupBy("lang", "reached")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    is_rejected = (F.col("reached") >= percent).cast("int")
    f1 = F.try_divide(
        2 * F.sum(toxic * is_rejected), F.sum((toxic + clean) * is_rejected + toxic)
    )
    candidates = (
        histogram.withColumn(
            "percent", F.explode(F.sequence(F.lit(_LOWEST), F.lit(_HIGHEST)))
        )
        .groupBy("lang", "percent")
        .agg(f1.alias("f1"), F.least(F.sum(toxic), F.sum(clean)).alias("examples"))
        .where(F.col("examples") >= max(min_examples, 1))
    )
    sort_key = F.struct(-F.col("f1"), F.abs(percent - 100 * DEFAULT_THRESHOLD), percent)
    return candidates.groupBy("lang").agg(
        F.min_by(percent / 100, sort_key).alias("threshold")
    )


def evaluate_toxicity(docs: DataFrame, model: TextCnn, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``score``, ``threshold`` and ``rejected`` for each input row.

    Thresholds are calibrated on ``labels`` and default to 0.5 when ``lang`` is null or has too few
    labels. Scores at or above the threshold are rejected. Duplicate rows and rows with a null
    ``doc_id`` are preserved.
    """
    scored = save(
        score_toxicity(docs.select("doc_id", "lang", "text"), model).drop("text")
    )
    thresholds = save(calibrate_thresholds(scored, labels))
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    is_rejected = F.col("score") >= threshold
    return skew_join(scored, thresholds, "lang", "left").select(
        "doc_id", "score", threshold.alias("threshold"), is_rejected.alias("rejected")
    )


def _known(labels: DataFrame) -> DataFrame:
    label = F.col("toxic").cast("int")
    return labels.where(label.isin(0, 1)).select("doc_id", label.alias("label"))
