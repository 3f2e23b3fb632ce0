"""Tests for the result invariants of jobs that use target-generated IDs."""

from __future__ import annotations

import re
from graphlib import TopologicalSorter

import pytest

from bulkframe import TargetTable, Workspace, types
from bulkframe.plans.writers import (
    import_concurrent_writers,
    import_parents_then_children,
)
from tests.helpers import rows_of, sql_rows

WRITER_CANDIDATES_SQL = """
    SELECT product.sku, (load_id % 8 + 8) % 8 AS writer, item_id, product.name, product.price
    FROM product_feed WHERE product.sku IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product.sku, writer ORDER BY item_id) = 1"""

PARENTS_SQL = """
    SELECT CASE WHEN customer IS NULL THEN 'public' ELSE target_schema END AS own,
           product.sku, item_id, product.name, product.tags
    FROM product_feed JOIN load_calls USING (load_id) LEFT JOIN tenant_routes USING (customer)
    WHERE (own || product.sku) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY own, product.sku ORDER BY item_id) = 1"""


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_concurrent_writes_are_serializable(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = import_concurrent_writers(spark, data_dir, tmp_path)
    inserted = rows_of(result_df.drop("row_id"))
    candidates = sql_rows(WRITER_CANDIDATES_SQL, data_dir)
    assert set(inserted) <= set(candidates)
    assert [row[0] for row in inserted] == sorted(
        {candidate[0] for candidate in candidates}
    )
    assert len(
        {row_id for (row_id,) in rows_of(result_df, "row_id") if row_id > 0}
    ) == len(inserted)

    writer_by_sku = {sku: writer for sku, writer, *_ in inserted}
    precedence_graph = TopologicalSorter()
    for sku, writer, *_ in candidates:
        precedence_graph.add(writer, *{writer_by_sku[sku]} - {writer})
    precedence_graph.prepare()
    attempts_df = Workspace(spark, tmp_path).latest_report("attempts")
    assert attempts_df.where("failed_batch IS NULL").count() == 8
    assert attempts_df.where("failed_batch = 1").isEmpty() == (not candidates)


def test_tags_reference_generated_product_ids(spark, data_dir):
    joined_df = import_parents_then_children(spark, data_dir)
    parents = sql_rows(PARENTS_SQL, data_dir)
    expected = [
        (*parent, *child)
        for *parent, tags in parents
        for child in (enumerate(tags, start=1) if tags else [(0, None)])
    ]
    assert rows_of(joined_df.drop("parent_id")) == sorted(expected)
    parent_ids = [
        row[0]
        for row in rows_of(
            joined_df.select("parent_id", "target_schema", "sku").distinct()
        )
    ]
    assert len(parent_ids) == len(set(parent_ids)) == len(parents)
    assert all(re.fullmatch(types.UUID_PATTERN, parent_id) for parent_id in parent_ids)


@pytest.mark.parametrize("step", ["stage", "commit"])
def test_child_write_failure_rolls_back_parents(
    spark, odd_dir, tmp_path, monkeypatch, step
):
    original_method = getattr(TargetTable, step)

    def fail_on_tag_table(table, *args, **kwargs):
        if table.path.endswith("product_tag"):
            raise ConnectionError
        return original_method(table, *args, **kwargs)

    monkeypatch.setattr(TargetTable, step, fail_on_tag_table)
    with pytest.raises(ConnectionError):
        import_parents_then_children(spark, odd_dir, tmp_path)
    for name in ("product", "product_tag"):
        assert (
            Workspace(spark, tmp_path).table(name, "parent_id string").read().isEmpty()
        )
