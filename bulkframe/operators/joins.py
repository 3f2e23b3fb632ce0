"""Equi-join for potentially skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bulkframe.functions.columns import named

_HASH = "_key_hash"


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on equal keys, splitting skewed keys across tasks.

    Unless the join is inner, only ``left`` can be split, so ``right`` should have unique keys.

    No broadcast is forced: Spark broadcasts a side only if its size is below the session's
    threshold, and shuffles otherwise. Adaptive query execution then splits a skewed partition, but
    only if both sides come straight from a shuffle and no later step relies on the join's
    partitioning. An aggregate on the same key, before or after, silently disables the splitting.

    Joining on the key and its hash matches the same rows, but gives the join a partitioning that
    no adjacent step shares. So skewed keys are always split, and a later aggregate combines rows
    map-side before it shuffles. With the hash first, sorting also compares numbers, not strings.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = _join_key_hash(left, right, join_keys)
    if key_hash is None:
        return left.join(right, join_keys, how)
    left_hashed, right_hashed = (
        side.select("*", key_hash.alias(_HASH)) for side in (left, right)
    )
    return left_hashed.join(right_hashed, [_HASH, *join_keys], how).drop(_HASH)


def _join_key_hash(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> Column | None:
    """Hash the join keys whose equal values always hash identically on both sides, if any."""
    hash_columns = []
    for key in join_keys:
        dtype = left.schema[key].dataType
        is_collated = isinstance(dtype, StringType) and dtype != StringType()
        if dtype == right.schema[key].dataType and not is_collated:
            hash_columns.append(named(key))
    return F.xxhash64(*hash_columns) if hash_columns else None
