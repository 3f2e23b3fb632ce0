"""Tests for physical plan properties that determine whether jobs scale to large inputs."""

from __future__ import annotations

import re

import pytest

from bulkframe import TableMapping, Workspace, types
from bulkframe.operators.constraints import Unique, not_null, find_violations
from bulkframe.operators.feed import Feed
from bulkframe.operators.loads import insert_with_quarantine, evaluate_loads
from bulkframe.operators.lookup import find_rows
from bulkframe.operators.positions import fold_copies
from bulkframe.plans import audits, copy_csv, encodings, imports, lookups, mappings
from bulkframe.plans.catalog import BASIC_PRODUCT, Catalog
from tests.helpers import exchanges, final_plan, rows_of, settings


@pytest.fixture(autouse=True)
def whole_plan_texts(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.mark.parametrize(
    "job",
    [
        encodings.encode_numbers,
        encodings.encode_temporals,
        mappings.map_enums,
        mappings.map_references,
        mappings.map_user_converters,
        lookups.lookup_in_list,
    ],
)
def test_row_level_jobs_use_no_shuffles_or_python_udfs(spark, odd_dir, job):
    assert not re.search("Exchange|Python|InArrow", final_plan(job(spark, odd_dir)))


def test_key_list_and_schema_filters_are_pushed_down(spark, odd_dir):
    assert "PushedFilters: [In(category" in final_plan(
        lookups.lookup_in_list(spark, odd_dir)
    )
    assert "EqualTo(target_schema,public)" in final_plan(
        lookups.find_by_skus(spark, odd_dir)
    )


def test_null_item_check_prunes_struct_to_one_narrow_field(spark, odd_dir):
    catalog = Catalog(spark, odd_dir)
    plan = final_plan(
        evaluate_loads(catalog.customer_loads(), catalog.items(), BASIC_PRODUCT)
    )
    assert set(re.findall("product:struct<(.*?)>", plan)) == {"price:decimal(19,2)"}


@pytest.mark.parametrize(
    "job",
    [
        audits.constraint_violations,
        audits.feed_change_report,
        copy_csv.copy_batch_payloads,
        lookups.find_by_sku_and_category,
        lookups.lookup_across_schemas,
        lookups.lookup_result_mapper,
    ],
)
def test_no_broadcast_or_cartesian_join_when_auto_broadcast_is_disabled(
    spark, odd_dir, job
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search("Broadcast|Cartesian", final_plan(job(spark, odd_dir)))


def get_plan_without_broadcast(spark, df) -> str:
    """Return the initial physical plan, before exchange reuse, with auto-broadcast disabled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return df._jdf.queryExecution().executedPlan().toString()


def test_evaluate_loads_with_all_constraints_scans_feed_three_times(spark, odd_dir):
    catalog = Catalog(spark, odd_dir)
    constraint_args = catalog.constraints(), catalog.table("products")
    df = evaluate_loads(
        catalog.load_routes(),
        catalog.items(),
        imports.CHECKED_PRODUCT,
        *constraint_args,
    )
    plan = get_plan_without_broadcast(spark, df)
    assert len(re.findall("FileScan.*product_feed", plan)) == 3
    assert plan.count("Exchange") <= 13
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(("hot_keys", "shuffles"), [(False, 2), (True, 3)])
def test_lookup_shuffles_each_side_once_unless_deduplicating_hot_keys(
    spark, odd_dir, hot_keys, shuffles
):
    target_df, keys_df = map(Catalog(spark, odd_dir).table, ("products", "lookup_keys"))
    matched_df = find_rows(target_df, keys_df, ["sku"], hot_keys=hot_keys)
    assert get_plan_without_broadcast(spark, matched_df).count("Exchange") == shuffles
    assert (
        matched_df.count()
        == target_df.join(keys_df.select("sku").distinct(), "sku").count()
    )


def test_per_schema_unique_check_shuffles_keys_once(spark):
    rows = [("a", 1, "x"), ("a", 2, "x"), ("a", 3, "y"), ("b", 4, "y"), ("b", 4, "y")]
    df = spark.createDataFrame(rows, "target_schema string, item_id long, sku string")
    target_df = spark.createDataFrame(
        [("a", "y")] * 2, "target_schema string, sku string"
    )
    result_df = find_violations(
        Feed(df, "target_schema", "item_id"), [Unique("sku")], target_df
    )
    assert [kind for kind, columns in exchanges(result_df) if "_key0" in columns] == [
        "Exchange"
    ]
    assert rows_of(result_df, "item_id", "spared") == [(2, 0), (3, 0), (4, 1)]


def test_insert_with_quarantine_deduplicates_only_repeated_ids(
    spark, tmp_path, monkeypatch
):
    dedup_input_ids = []

    def spy_fold_copies(df, id_columns):
        dedup_input_ids.extend(rows_of(df, *id_columns))
        return fold_copies(df, id_columns)

    monkeypatch.setattr("bulkframe.operators.loads.fold_copies", spy_fold_copies)
    rows = [
        (7, 1, "x"),
        (7, 1, "x"),
        (7, 2, "x"),
        (7, 3, None),
        (7, None, "y"),
        (7, None, "y"),
    ]
    items_df = spark.createDataFrame(rows, "load_id long, item_id long, sku string")
    calls_df = spark.sql(
        "SELECT 7L AS load_id, 'a' AS target_schema, string(NULL) AS refusal"
    )
    workspace = Workspace(spark, tmp_path)
    mapping = TableMapping.of(sku=types.TEXT)
    table = workspace.table("product", "item_id long, sku string")
    quarantine = workspace.table(
        "quarantine", "item_id long, sku string, disposition string"
    )
    feed = Feed(items_df, "load_id", "item_id")
    constraints = [not_null("sku"), Unique("sku")]
    insert_with_quarantine(calls_df, feed, mapping, table, quarantine, constraints)
    assert rows_of(table.read()) == [(None, "y"), (1, "x")]
    assert rows_of(quarantine.read()) == [(2, "x", "23505"), (3, None, "23502")]
    assert dedup_input_ids == [(None,), (None,), (1,), (1,)]
