"""Readers for the input tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bulkframe.sources.tables import read_table, table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels (1 or 0), which cover a subset of the documents."""
    return spark.read.schema("doc_id bigint, toxic int").parquet(
        table_path(data_dir, "labels")
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    schema = "page_id bigint, url string, html string"
    return spark.read.schema(schema).parquet(table_path(data_dir, "pages"))
