"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

All documents start in one group. Each pass splits the unresolved groups by the next segment of
bytes. A group is resolved once it has a single member or no bytes remain. Duplicates are compared
on every byte, so there is no risk of hash collisions.

Most documents are unique after the first pass, at which point their text is dropped. Segments grow
quickly, so 1 MB duplicates take four passes. Groups are never collected into one task: they are
counted with partial aggregation, and the join back to their members splits skewed groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulkframe.llm.texts import WHITESPACE, text_or_empty
from bulkframe.operators.joins import skew_join
from bulkframe.sources.folders import save

INITIAL_SEGMENT_BYTES = 64
SEGMENT_GROWTH_FACTOR = 32
MAX_SEGMENT_BYTES = 2**21


def remove_whitespace(text: Column) -> Column:
    """Remove all spaces, tabs, line breaks, vertical tabs and form feeds from ``text``."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)


def find_exact_duplicates(
    docs: DataFrame, content: Column | None = None, carry: Sequence[Column] = ()
) -> DataFrame:
    """Group documents with byte-identical ``content``, which defaults to the text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` pass-through columns
    for each row. Each group retains the document with the longest text in code points, breaking
    ties by the smallest ``doc_id``.

    Null and empty content are grouped together. Repeated rows count towards ``group_size`` and are
    all returned. A row with a null ``doc_id`` cannot be referenced, so it is kept as a singleton.
    """
    content = text_or_empty() if content is None else content
    input_df = docs.select(
        "doc_id",
        F.length(text_or_empty()).alias("chars"),
        F.struct("doc_id", *carry).alias("carried"),
        F.coalesce(content.cast("binary"), F.lit(b"")).alias("rest"),
    )
    singleton_cols = [
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size"),
    ]
    resolved_dfs = [
        input_df.where(F.col("doc_id").isNull()).select("carried", *singleton_cols)
    ]

    unresolved_df = input_df.where(F.col("doc_id").isNotNull()).withColumn(
        "keep_id", F.lit(0)
    )
    segment_bytes = INITIAL_SEGMENT_BYTES
    while True:
        split_df = save(_split_groups(unresolved_df, segment_bytes))
        resolved_dfs.append(
            split_df.where(F.col("rest").isNull()).select(resolved_dfs[0].columns)
        )
        unresolved_df = split_df.where(F.col("rest").isNotNull())
        if unresolved_df.isEmpty():
            break
        segment_bytes = min(segment_bytes * SEGMENT_GROWTH_FACTOR, MAX_SEGMENT_BYTES)

    doc_id, *carry_cols = (
        F.col("carried")[n].alias(n) for n in input_df.schema["carried"].dataType.names
    )
    is_kept = F.col("keep_id").eqNullSafe(F.col("carried.doc_id")).alias("kept")
    return reduce(DataFrame.union, resolved_dfs).select(
        doc_id, "keep_id", "group_size", is_kept, *carry_cols
    )


def _split_groups(unresolved_df: DataFrame, segment_bytes: int) -> DataFrame:
    """Split each group by its next ``segment_bytes`` bytes, setting ``rest`` to null once resolved.

    Each group is identified by the document it would retain, so the final split also selects it.
    """
    keyed_df = unresolved_df.select(
        "doc_id",
        "chars",
        "carried",
        F.col("keep_id").alias("parent"),
        F.substring("rest", 1, segment_bytes).alias("digit"),
        F.substr("rest", F.lit(segment_bytes + 1)).alias("rest"),
    )
    groups_df = keyed_df.groupBy("parent", "digit").agg(
        F.min(F.struct(-F.col("chars"), "doc_id"))["doc_id"].alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    is_unresolved = (F.col("group_size") > 1) & (F.length("digit") == segment_bytes)
    remaining_bytes = F.when(is_unresolved, F.col("rest")).alias("rest")
    joined_df = skew_join(keyed_df, groups_df, ["parent", "digit"])
    return joined_df.select(
        "doc_id", "chars", "carried", "keep_id", "group_size", remaining_bytes
    )
