"""Tests for bulk lookups: reports, mappers, key coverage, estimates and self-references."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bulkframe import Feed, Lookups, Workspace
from bulkframe.operators import hierarchy, lookup
from bulkframe.plans.lookups import lookup_distinct_keys_estimate, lookup_in_list
from tests.helpers import rows_of, sql_rows


@pytest.fixture
def lookups(spark, tmp_path):
    calls = [(1, "a", None), (2, "b", None), (3, "a", None), (4, "a", None)]
    calls += [(5, None, "unknown_customer")]
    keys = [(1, 10, "x"), (1, 10, "x"), (1, 11, "y"), (2, 12, "y"), (9, 13, "x")]
    keys += [(3, 14, "x"), (3, 14, "x"), (3, 15, None)]
    target_rows = [("a", "x", 1), ("a", "x", 2), ("b", "y", 4)]
    return Lookups(
        Feed(
            spark.createDataFrame(keys, "call int, sent int, code string"),
            "call",
            "sent",
        ),
        ["code"],
        spark.createDataFrame(
            target_rows, "target_schema string, code string, units int"
        ),
        Workspace(spark, tmp_path),
        spark.createDataFrame(calls, "call int, target_schema string, refusal string"),
    )


def test_each_lookup_matches_only_its_own_schema_and_reports_missing_keys(lookups):
    assert rows_of(lookups.found(), "call", "units") == [(1, 1), (1, 2), (2, 4)]
    assert rows_of(lookups.missing()) == [(1, "y", 1)]


def test_rejection_report_omits_key_values_and_includes_empty_calls(
    spark, lookups, tmp_path
):
    report_df = (
        Workspace(spark, tmp_path).latest_report("lookups").dropna(subset=["refusal"])
    )
    expected = [
        (3, "a", "null_key", 3, "code"),
        (5, None, "unknown_customer", None, None),
    ]
    assert rows_of(report_df) == rows_of(lookups.refused) == expected


def test_mapper_receives_every_accepted_lookup_with_staged_key_count(lookups):
    results_df = lookups.map_results(
        lambda row, n_keys: F.array(n_keys, F.sum(row["units"])), "array<int>"
    )
    assert rows_of(results_df) == [(1, [3, 3]), (2, [1, 4]), (4, [0, None])]


def test_mapper_error_propagates_to_caller(lookups):
    df = lookups.map_results(
        lambda row, n_keys: F.sum(row["units"]) / (n_keys - 3), "double"
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        df.collect()


def test_unrequested_key_fails_coverage_check(spark):
    requested_df = spark.range(2).withColumn("times_asked", F.lit(1))
    with pytest.raises(PySparkException, match="not asked for"):
        lookup.find_missing_keys(requested_df, spark.range(3), ["id"]).count()


def test_empty_key_list_returns_no_rows(spark, odd_dir):
    assert lookup_in_list(spark, odd_dir, "sku", []).isEmpty()


def test_estimates_are_within_five_percent_of_exact_counts(spark, data_dir):
    exact_counts = sql_rows(
        """SELECT CASE WHEN customer IS NULL THEN 'public' ELSE target_schema END AS own, count(*),
                  count(DISTINCT sku),
                  count(DISTINCT (sku, category)) FILTER ((sku || category) IS NOT NULL)
           FROM lookup_keys JOIN lookup_calls USING (lookup_id)
           LEFT JOIN tenant_routes USING (customer) WHERE own IS NOT NULL GROUP BY own""",
        data_dir,
    )
    estimates = rows_of(lookup_distinct_keys_estimate(spark, data_dir))
    for estimate, exact in zip(estimates, sorted(exact_counts), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)


def build_parent_map(depth: int) -> dict[str, str | None]:
    """Map child to parent for rooted and orphaned chains, a cycle with a tail and random edges."""
    rng = random.Random(depth)
    parents = {
        "root0": None,
        "orphan0": "absent",
        "ring0": f"ring{depth}",
        "tail0": "ring0",
    }
    for kind in ("root", "orphan", "ring", "tail"):
        parents |= {f"{kind}{n + 1}": f"{kind}{n}" for n in range(depth)}
    other_nodes = [f"other{n}" for n in range(10)]
    return parents | {node: rng.choice([None, *other_nodes]) for node in other_nodes}


def reference_walk_ancestors(
    parents: dict[str, str | None], node: str | None
) -> tuple[list[str], str]:
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, (
        "loadable" if node is None else "cycle" if node in path else "missing_ancestor"
    )


@pytest.mark.parametrize("depth", [0, 3, 4, 15, 16, 70])
def test_self_references_are_resolved_to_any_depth(spark, depth):
    parents = build_parent_map(depth)
    nodes_df = spark.createDataFrame(
        list(parents.items()), "id string, parent_id string"
    )
    traversals = {node: reference_walk_ancestors(parents, node) for node in parents}
    assert rows_of(hierarchy.assign_load_waves(nodes_df, "id", "parent_id")) == [
        (node, parents[node], status, len(path) if status == "loadable" else None)
        for node, (path, status) in sorted(traversals.items())
    ]

    start_ids = [f"{kind}{depth}" for kind in ("root", "orphan", "ring", "tail")] + [
        "other0"
    ]
    keys_df = spark.createDataFrame(
        zip([*start_ids, *start_ids, "absent"]), "id string"
    )
    ancestors_df = hierarchy.find_ancestors(keys_df, nodes_df, "id", "parent_id")
    assert rows_of(ancestors_df, "wanted_id", "hops", "id") == sorted(
        (start, hops, node)
        for start in start_ids
        for hops, node in enumerate(traversals[start][0])
    )
