"""Determine which conflicting loads would commit if run serially, each as an atomic transaction.

A *claim* is a (load, key) pair. A load commits unless an earlier committed load claims one of its
keys. This is inherently sequential, but only among loads that share a key, and two optimizations
resolve those iteratively:

* A load that is the earliest on all of its keys commits. This resolves most loads at once.
* A schema's earliest pending loads depend on no others, so one task can simulate them in order, up
  to a fixed number of claims. This resolves long conflict chains in few iterations.

After each iteration, loads that conflict with a committed load are removed. The result is exact.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkframe.functions.columns import first_match, named
from bulkframe.operators import routing
from bulkframe.operators.feed import Feed
from bulkframe.operators.joins import skew_join
from bulkframe.operators.loads import OK
from bulkframe.operators.positions import running_total
from bulkframe.sources.folders import save
from bulkframe.sources.target_table import SCHEMA

CLAIMS_PER_TASK = 200_000

_KEY = [SCHEMA, "key"]


def evaluate_loads_serially(
    calls: DataFrame, items: Feed, key: str, existing: DataFrame
) -> DataFrame:
    """Return each call's ``outcome``, ``blocked_by`` and ``rows_kept``, enforcing a unique ``key``.

    ``calls`` must have ``target_schema``, ``refusal`` and an integer ``turn``. An accepted call can
    still fail as ``invalid`` (a null or duplicate key), ``stored_conflict`` or ``load_conflict``.
    """
    loads = calls.select(F.col(items.call).alias("load"), SCHEMA, "refusal", "turn")
    key_counts = items.rows.groupBy(
        F.col(items.call).alias("load"), named(key).alias("key")
    ).count()
    existing_keys = existing.select(
        SCHEMA, named(key).alias("key"), F.lit(True).alias("taken")
    ).distinct()
    routed = skew_join(key_counts, routing.filter_accepted(loads), "load")
    claims = save(skew_join(routed, existing_keys, _KEY, "left"))

    has_invalid_key = F.bool_or(F.col("key").isNull() | (F.col("count") > 1))
    error_code = first_match(
        [("invalid", has_invalid_key), ("stored_conflict", F.bool_or("taken"))]
    )
    load_checks = save(
        claims.groupBy("load").agg(
            F.sum("count").alias("size"), error_code.alias("fault")
        )
    )
    valid_loads = load_checks.where(F.col("fault").isNull())
    valid_claims = skew_join(
        claims.select(*_KEY, "load", "turn"), valid_loads, "load", "left_semi"
    )

    conflict = F.when(F.col("blocked_by").isNotNull(), "load_conflict")
    outcome = F.coalesce("refusal", "fault", conflict, F.lit(OK))
    checked_loads = loads.join(load_checks, "load", "left")
    return checked_loads.join(find_blocked_loads(valid_claims), "load", "left").select(
        F.col("load").alias(items.call),
        SCHEMA,
        outcome.alias("outcome"),
        "blocked_by",
        F.coalesce(F.when(outcome == OK, F.col("size")), F.lit(0)).alias("rows_kept"),
    )


def find_blocked_loads(
    claims: DataFrame, claims_per_task: int = CLAIMS_PER_TASK
) -> DataFrame:
    """Return each blocked ``load`` with ``blocked_by``, the earliest conflicting committed load.

    ``claims`` has one row per ``load`` and ``key``, with the load's ``target_schema`` and its
    integer ``turn``. Loads are ordered by ``turn``, then by their integer id.
    """
    conflicting = _find_conflicting_claims(claims)
    committed = [conflicting.select("load").where(F.lit(False))]
    pending = conflicting
    while pending.count() > claims_per_task:
        earliest_commits = _simulate_serial_commits(
            _take_earliest_claims(pending, claims_per_task)
        )
        newly_committed = save(
            _find_unblocked_loads(pending).union(earliest_commits).distinct()
        )
        committed.append(newly_committed)
        resolved = _holders(pending, newly_committed).select("load").distinct()
        pending = save(skew_join(pending, resolved, "load", "left_anti"))
    committed.append(_simulate_serial_commits(pending))
    return (
        _holders(conflicting, reduce(DataFrame.union, committed))
        .where(F.col("holder.load") != F.col("load"))
        .groupBy("load")
        .agg(F.min("holder")["load"].alias("blocked_by"))
    )


def _find_conflicting_claims(claims: DataFrame) -> DataFrame:
    duplicate_keys = claims.groupBy(_KEY).count().where(F.col("count") > 1)
    return save(skew_join(claims, duplicate_keys, _KEY, "left_semi"))


def _holders(claims: DataFrame, committed: DataFrame) -> DataFrame:
    """Return the claims on keys owned by a ``committed`` load, with that load as ``holder``."""
    committed_claims = skew_join(claims, committed, "load", "left_semi")
    return skew_join(
        claims,
        committed_claims.select(*_KEY, F.struct("turn", "load").alias("holder")),
        _KEY,
    )


def _find_unblocked_loads(claims: DataFrame) -> DataFrame:
    earliest = claims.groupBy(_KEY).agg(
        F.min(F.struct("turn", "load"))["load"].alias("earliest")
    )
    return (
        skew_join(claims, earliest, _KEY)
        .groupBy("load")
        .agg(F.bool_and(F.col("earliest") == F.col("load")).alias("unopposed"))
        .where("unopposed")
        .select("load")
    )


def _take_earliest_claims(claims: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` claims per schema from its earliest loads, never splitting a load."""
    claim_counts = claims.groupBy(SCHEMA, "turn", "load").count()
    cumulative = running_total(
        claim_counts, F.col("count"), [F.col("turn"), F.col("load")], [SCHEMA]
    )
    earliest_loads = cumulative.where(F.col("before") + F.col("count") <= limit).select(
        "load"
    )
    return skew_join(claims, earliest_loads, "load", "left_semi")


def _simulate_serial_commits(claims: DataFrame) -> DataFrame:
    """Return the loads that commit. Each schema runs in one task; callers must limit its claims."""

    def simulate_schema(schema_claims: pd.DataFrame) -> pd.DataFrame:
        ordered = schema_claims.sort_values(["turn", "load"])
        loads = ordered["load"].to_numpy()
        key_codes, unique_keys = pd.factorize(ordered["key"])
        load_offsets = np.flatnonzero(np.r_[True, loads[1:] != loads[:-1]])
        key_exists = np.zeros(len(unique_keys), dtype=bool)
        is_committed = np.zeros(len(load_offsets), dtype=bool)
        for i, load_keys in enumerate(np.split(key_codes, load_offsets[1:])):
            if not key_exists[load_keys].any():
                key_exists[load_keys] = is_committed[i] = True
        return pd.DataFrame({"load": loads[load_offsets[is_committed]]})

    return claims.groupBy(SCHEMA).applyInPandas(simulate_schema, "load bigint")
