"""Predefined jobs that run each operator on a full input table with production parameters.

Each job takes a Spark session and the directory of its input tables. Where the result can be
expressed in SQL, ``sql/<job>.sql`` is the reference query that the tests compare it against.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.errors import verify_count
from bulkframe.functions.columns import total
from bulkframe.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from bulkframe.llm.language_id import fit_language_model, identify_languages
from bulkframe.llm.licence_texts import load_builtin_licences
from bulkframe.llm.licences import scan_licences
from bulkframe.llm.mixing import mix_sources
from bulkframe.llm.packing import pack_pieces
from bulkframe.llm.quality import evaluate_quality
from bulkframe.llm.sampling import in_fold
from bulkframe.llm.simhash import find_near_duplicates
from bulkframe.llm.substring_dedup import remove_repeated_passages
from bulkframe.llm.tables import read_documents, read_labels, read_pages
from bulkframe.llm.texts import text_or_empty
from bulkframe.llm.tokens import tokenize_documents
from bulkframe.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity, evaluate_toxicity
from bulkframe.llm.warc import PAGE_ID_FIELD, read_warc, write_warc
from bulkframe.operators.joins import skew_join
from bulkframe.sources.folders import save
from bulkframe.sources.workspace import Workspace

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35 words or more and summarise the result per document."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir), window_words=35)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest, "removed")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates by SimHash of 3-word shingles, with a Hamming radius of 2."""
    clusters = find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, radius=2
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace."""
    content = remove_whitespace(text_or_empty())
    digest = F.sha2(content, 256).alias("text_sha256")
    return find_exact_duplicates(
        read_documents(spark, data_dir), content, carry=[digest]
    )


def warc_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC, read them back and return each page's payload size and digest."""
    warc_dir = Workspace(spark, out_dir).files("warc")
    archives = write_warc(
        read_pages(spark, data_dir), warc_dir, revisit_from_bytes=1000
    )
    fields = F.col("fields")
    records = save(
        read_warc(spark, warc_dir)
        .where(F.col("fault").isNull())
        .select(
            fields[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            F.coalesce(fields["warc-refers-to"], "record_id").alias("response_id"),
        )
    )
    verify_count(
        "sound records", archives.agg(total("records")).first()[0], records.count()
    )

    responses = records.where(F.col("record_type") == "response")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.where(F.col("record_type") == "revisit")
    resolved_revisits = skew_join(
        revisits.drop("payload_bytes", "payload_digest"),
        originals,
        "response_id",
        "left",
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response_id"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the known licence texts and notices that each document matches or contains."""
    return scan_licences(read_documents(spark, data_dir), load_builtin_licences(spark))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, distances from its language, and filter decision."""
    return evaluate_quality(read_documents(spark, data_dir))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus at its original size to balance the sources, with one row per draw."""
    mix = mix_sources(read_documents(spark, data_dir))
    return mix.draws.withColumn("exponent", F.lit(mix.exponent))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(4, 2))
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity, holding out a fifth of the labels when fitting the model and thresholds."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(5, 0)
    train_labels = read_labels(spark, data_dir).where(~is_held_out)
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return evaluate_toxicity(
        docs, fit_toxicity(docs, train_labels), train_labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with their CRC-32.

    ``tokenizer_dir`` contains `TOKENIZER_FILE` and defaults to the ``TOKENIZER_DIR`` environment
    variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_documents(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
