"""Combine lookups and loads for idempotent inserts, upserts and comparison with stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from bulkframe.functions.columns import first_match, named
from bulkframe.operators.joins import skew_join
from bulkframe.sources.commit_log import Commit
from bulkframe.sources.folders import save, temporary_steps
from bulkframe.sources.target_table import SCHEMA, TargetTable


def deduplicate_by_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    first_row = F.min_by("_row", "_order").alias("_row")
    return (
        _group_by_key(_pack_candidates(rows, key, order), key)
        .agg(first_row)
        .select(*map(named, key), "_row.*")
    )


def insert_if_absent(
    table: TargetTable, rows: DataFrame, key: Sequence[str], order: str
) -> Commit:
    """Append the first row for each key that is not already in the table. This is idempotent.

    Existing keys go through the same aggregation that deduplicates the rows, so only one shuffle
    is needed.
    """
    version = table.version()
    existing_keys = table.read().select(*map(named, key), F.lit(True).alias("_stored"))
    combined = _pack_candidates(rows, key, order).unionByName(
        existing_keys, allowMissingColumns=True
    )
    per_key = _group_by_key(combined, key).agg(
        F.min_by("_row", "_order").alias("_row"), F.count("_stored").alias("_stored")
    )
    new_rows = per_key.where(F.col("_stored") == 0).select(*map(named, key), "_row.*")
    return table.append(new_rows, based_on=version)


@temporary_steps()
def upsert(
    table: TargetTable,
    rows: DataFrame,
    key: Sequence[str],
    order: str,
    updatable: Sequence[str],
) -> None:
    """Upsert the latest row per key, updating only the ``updatable`` columns of existing rows.

    Changes are detected first, and only the affected schemas are rewritten, in a single commit. A
    failure leaves the old table readable, and repeating an upsert writes nothing. In the rewritten
    schemas, ``change_kind`` records whether each row was inserted, updated or unchanged.
    """
    version = table.version()
    stored, current_values = table.read(), F.struct(*map(named, updatable))
    changes = save(
        _find_changed_rows(_pack_candidates(rows, key, order), stored, key, updatable)
    )
    if changes.isEmpty():
        return
    by_schema = table.per_schema and SCHEMA in key
    if by_schema:
        # Safe to collect: there are no more schema names than folders in the table's commits.
        stored = table.read_schemas(
            row[0] for row in changes.select(SCHEMA).distinct().collect()
        )

    new_row = F.col("_row")
    names = [name for name in stored.columns if name != "change_kind"]
    joined = skew_join(stored, changes.where("_stored"), key, "left")
    is_updated = new_row.isNotNull() & (
        current_values != _project_struct(new_row, updatable)
    )
    existing = joined.withColumns(
        {
            **{
                name: F.when(is_updated, new_row[name]).otherwise(named(name))
                for name in updatable
            },
            "change_kind": F.when(is_updated, "updated").otherwise("unchanged"),
        }
    )
    inserted = changes.where(~F.col("_stored")).select(*map(named, key), "_row.*")
    merged = existing.select(*map(named, names), "change_kind").union(
        inserted.select(*map(named, names), F.lit("inserted"))
    )
    (table.replace_schemas if by_schema else table.replace)(merged, based_on=version)


def compare_with_stored(
    rows: DataFrame, stored: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``verdict`` column: ``equal``, ``different``, or ``missing`` if the key is not stored.

    A row is equal if any stored row with the same key matches on all ``columns``, using null-safe
    equality. Both checks join to distinct values, so duplicate keys on both sides do not fan out.
    """
    content = F.struct(*map(named, columns)).alias("_content")
    existing_values = stored.select(*map(named, key), content).distinct()
    existing_keys = stored.select(
        *map(named, key), F.lit(True).alias("_known")
    ).distinct()
    joined = skew_join(rows.select("*", content), existing_keys, key, "left")
    compared = skew_join(
        joined,
        existing_values.withColumn("_same", F.lit(True)),
        [*key, "_content"],
        "left",
    )
    status = first_match(
        [("equal", F.col("_same")), ("different", F.col("_known"))], "missing"
    )
    return compared.select(*map(named, rows.columns), status.alias("verdict"))


def _pack_candidates(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    payload = F.struct(*(named(name) for name in rows.columns if name not in key))
    return rows.select(
        *map(named, key), payload.alias("_row"), named(order).alias("_order")
    )


def _group_by_key(rows: DataFrame, key: Sequence[str]) -> GroupedData:
    # Whole-row aggregation is sort-based, and a numeric hash sorts much faster than strings.
    return rows.groupBy(F.xxhash64(*map(named, key)), *map(named, key))


def _project_struct(row: Column, names: Sequence[str]) -> Column:
    return F.struct(*(row[name].alias(name) for name in names))


def _find_changed_rows(
    candidates: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    updatable: Sequence[str],
) -> DataFrame:
    """Return the latest ``_row`` for each new or changed key. ``_stored`` flags existing keys."""
    existing_values = stored.select(
        *map(named, key), F.struct(*map(named, updatable)).alias("_content")
    )
    per_key = _group_by_key(
        candidates.unionByName(existing_values, allowMissingColumns=True), key
    ).agg(
        F.max_by("_row", "_order").alias("_row"),
        F.min("_content").alias("_least"),
        F.max("_content").alias("_most"),
    )
    new_values = _project_struct(F.col("_row"), updatable)
    is_unchanged = new_values.eqNullSafe(F.col("_least")) & new_values.eqNullSafe(
        F.col("_most")
    )
    changed = per_key.where(F.col("_row").isNotNull() & ~is_unchanged)
    return changed.select(
        *map(named, key), "_row", F.col("_least").isNotNull().alias("_stored")
    )
