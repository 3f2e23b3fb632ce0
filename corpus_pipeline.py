"""Turn raw documents into packed training sequences in five stages built on `bulkframe.llm`.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
but the last return a subset of their input rows with every column unchanged, so extra columns pass
through regardless of name. Empty input produces empty output.

Null texts are treated as empty strings: they are non-toxic and duplicates of each other. Rows with
a null ``doc_id`` cannot be joined to filter results, so they pass the filters but are never sampled
during source mixing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from bulkframe.llm.mixing import MixTarget, mix_sources
from bulkframe.llm.queries import build_packing_plan
from bulkframe.llm.sampling import in_fold
from bulkframe.llm.simhash import find_near_duplicates
from bulkframe.llm.tables import read_documents, read_labels
from bulkframe.llm.texts import text_or_empty
from bulkframe.llm.toxicity import fit_toxicity, evaluate_toxicity
from bulkframe.sources.folders import save, temporary_steps
from bulkframe.sources.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold for their language.

    Uses the same model as the ``toxicity_scores`` job, so its held-out metrics also apply here.
    """
    labels = read_labels(spark, sf_dir).where(~in_fold(5, 0))
    predictions = evaluate_toxicity(
        docs, fit_toxicity(read_documents(spark, sf_dir), labels), labels
    )
    return _exclude_documents(docs, predictions.where("rejected"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping one row: the longest, then the lowest ID."""
    dedup_results = find_exact_duplicates(docs, remove_whitespace(text_or_empty()))
    retained_docs = _exclude_documents(docs, dedup_results.where(~F.col("kept")))
    duplicate_ids = (
        dedup_results.where("kept").groupBy("doc_id").count().where(F.col("count") > 1)
    )
    return (
        retained_docs
        if duplicate_ids.isEmpty()
        else retained_docs.dropDuplicates(["doc_id", "text"])
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per connected component of SimHash matches (Hamming distance <= 2)."""
    components = find_near_duplicates(docs, shingle_words=3, radius=2)
    return _exclude_documents(
        docs, components.where(F.col("doc_id") != F.col("component_id"))
    )


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, using at most one epoch to avoid reintroducing duplicates."""
    sampled_docs = mix_sources(docs, MixTarget(max_epochs=1)).draws
    return docs.join(sampled_docs.select("doc_id"), "doc_id", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 4096-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_by_temperature),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages in order, saving each stage's output as a report in ``out_dir``."""
    workspace = Workspace(spark, out_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with temporary_steps():
            docs = workspace.report(name, stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    # Materialize the IDs so Spark knows their size and can broadcast a small set
    # instead of shuffling the texts.
    return docs.join(save(excluded_docs.select("doc_id")), "doc_id", "left_anti")
