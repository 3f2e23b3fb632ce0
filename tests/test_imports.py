"""Tests for import job tables and reports, including results that cannot be expressed in SQL."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bulkframe import TargetTable, VerificationError, Workspace, WriteResult
from bulkframe.operators import merge, metrics
from bulkframe.operators.resume import LoadProgress, resume_load
from bulkframe.operators.serial import find_blocked_loads
from bulkframe.plans import audits, expected_sql, imports, maintenance
from tests.helpers import assert_matches_sql, rows_of, sql_rows
from tests.odd_catalog import EdgeCaseCatalog, write_tables

LOAD_SCHEMAS_SQL = """
    SELECT load_id, CASE WHEN customer IS NULL THEN 'public' ELSE target_schema END
    FROM load_calls LEFT JOIN tenant_routes USING (customer) ORDER BY submitted_at, load_id"""


def read_product_table(spark, output_dir: Path, *columns: str) -> list[tuple]:
    """Read the given columns from the ``product`` table in ``output_dir``."""
    schema = ", ".join(
        f"{c} {'long' if c.endswith('_id') else 'string'}" for c in columns
    )
    return rows_of(Workspace(spark, output_dir).table("product", schema).read())


def group_values_by_load(column: str, data_dir: str) -> dict[int, list]:
    values = defaultdict(list)
    query = f"SELECT load_id, {column} FROM product_feed ORDER BY item_id"
    for load_id, value in sql_rows(query, data_dir):
        values[load_id].append(value)
    return values


def test_table_row_count_matches_reported_affected_rows(spark, odd_dir, tmp_path):
    reported = (
        imports.import_products(spark, odd_dir, tmp_path)
        .agg(F.sum("affected_rows"))
        .first()
    )
    assert len(read_product_table(spark, tmp_path, "sku")) == reported[0] > 0


def test_runtime_targets_receive_only_their_own_loads(spark, odd_dir, tmp_path):
    results = imports.import_to_runtime_targets(spark, odd_dir, tmp_path).collect()
    expected = [
        (r.target_schema,) for r in results for _ in range(r.affected_rows or 0)
    ]
    assert read_product_table(spark, tmp_path, "target_schema") == sorted(expected)


@pytest.mark.parametrize(
    "job",
    [
        imports.import_all_or_nothing,
        imports.import_autocommit,
        imports.import_serial_commits,
    ],
)
def test_each_load_stores_only_leading_items_up_to_rows_kept(
    spark, odd_dir, tmp_path, job
):
    rows_kept = dict(rows_of(job(spark, odd_dir, tmp_path), "load_id", "rows_kept"))
    item_ids = group_values_by_load("item_id", odd_dir)
    expected = [
        (schema, load_id, item_id)
        for load_id, schema in sql_rows(LOAD_SCHEMAS_SQL, odd_dir)
        for item_id in item_ids[load_id][: rows_kept[load_id]]
    ]
    assert expected
    assert read_product_table(
        spark, tmp_path, "target_schema", "load_id", "item_id"
    ) == sorted(expected)


def test_report_includes_position_and_column_of_each_error(spark, odd_dir, tmp_path):
    imports.import_all_or_nothing(spark, odd_dir, tmp_path)
    report_df = (
        Workspace(spark, tmp_path).latest_report("loads").where("outcome LIKE '23%'")
    )
    errors = set(
        rows_of(report_df, "load_id", "error_position", "outcome", "error_column")
    )
    violations = sql_rows(expected_sql(audits.constraint_violations), odd_dir)
    assert errors <= {
        (load_id, position, *rule) for load_id, position, _, *rule in violations
    }
    assert {error[2] for error in errors} == {"23502", "23503", "23505", "23514"}


def test_null_items_are_reported_by_id(spark, odd_dir, tmp_path):
    imports.import_mapped_catalog(spark, odd_dir, tmp_path)
    expected = sql_rows(
        "SELECT item_id FROM product_feed WHERE product IS NULL", odd_dir
    )
    report_df = Workspace(spark, tmp_path).latest_report("null_items")
    assert rows_of(report_df, "item_id") == sorted(expected) != []


def test_rolled_back_loads_leave_no_rows_on_disk(spark, odd_dir, tmp_path):
    imports.import_then_rollback(spark, odd_dir, tmp_path)
    files = [str(path) for path in (tmp_path / "tables").rglob("*.parquet")]
    on_disk_df = spark.read.schema("load_id long").parquet(
        *files, recursiveFileLookup=True
    )
    rolled_back_ids = sql_rows(
        "SELECT load_id FROM load_calls WHERE rolled_back", odd_dir
    )
    assert set(rows_of(on_disk_df)).isdisjoint(rolled_back_ids)


def test_resumed_import_matches_uninterrupted_import(spark, data_dir, tmp_path):
    expected = sql_rows(
        """SELECT item_id, row_number() OVER (ORDER BY item_id) AS place, (place + 999) // 1000,
                  product.id, product.sku, product.name, product.price
           FROM (SELECT DISTINCT * FROM product_feed WHERE product IS NOT NULL) ORDER BY 1""",
        data_dir,
    )
    rows = rows_of(imports.import_resume_after_stop(spark, data_dir, tmp_path))
    assert [row[:-1] for row in rows] == expected
    batch_attempts = {(row[2], row[-1]) for row in rows}
    assert len(batch_attempts) == len(dict(batch_attempts))
    assert len(batch_attempts) < 2 or {attempt for _, attempt in batch_attempts} == {
        1,
        2,
    }
    assert rows_of(imports.import_resume_after_stop(spark, data_dir, tmp_path)) == rows


def test_crash_before_commit_loses_only_uncommitted_rows(spark, tmp_path, monkeypatch):
    def open_table():
        schema = "id long, position long, batch_no long, attempt int"
        return TargetTable(spark, str(tmp_path), schema)

    def fail_commit(*args, **kwargs):
        raise ConnectionError

    df = spark.range(7).union(spark.range(3))
    options = {"batch_size": 2, "commits": 4}
    assert resume_load(df, open_table(), "id", stop_after=1, **options) == WriteResult(
        2, 1
    )
    failing_table = open_table()
    monkeypatch.setattr(failing_table, "commit", fail_commit)
    with pytest.raises(ConnectionError):
        resume_load(df, failing_table, "id", **options)
    assert LoadProgress.of(open_table()) == LoadProgress(
        attempt=1, batches=1, rows=2, last_id=1
    )
    assert resume_load(df, open_table(), "id", **options) == WriteResult(5, 3)
    assert resume_load(df, open_table(), "id", **options) == WriteResult(0, 0)
    assert rows_of(open_table().read()) == [
        (n, n + 1, n // 2 + 1, 1 + (n > 1)) for n in range(7)
    ]


def test_rows_added_between_attempts_are_stored_or_fail_the_load(spark, tmp_path):
    table = TargetTable(
        spark, str(tmp_path), "id long, position long, batch_no long, attempt int"
    )
    df = spark.range(1, 9, 2)
    resume_load(df, table, "id", batch_size=2, commits=2, stop_after=1)
    with pytest.raises(VerificationError, match="expected 2, counted 3"):
        resume_load(df.union(spark.range(2, 3)), table, "id", batch_size=2)
    with_later_id_df = df.union(spark.range(4, 5))
    assert resume_load(with_later_id_df, table, "id", batch_size=2) == WriteResult(3, 2)
    assert rows_of(table.read(), "id") == list(zip([1, 3, 4, 5, 7]))


def test_generated_ids_are_unique_and_assigned_ids_are_preserved(
    spark, data_dir, tmp_path
):
    expected = sql_rows(
        """SELECT record_id, upload_id, if(id <> 0, 'assigned', 'generated') AS policy,
                  nullif(id, 0), remark, fee
           FROM inspection_feed
           QUALIFY count(DISTINCT policy) OVER (PARTITION BY upload_id) = 1 ORDER BY 1""",
        data_dir,
    )
    result_df = imports.import_generated_ids(spark, data_dir, tmp_path)
    assert rows_of(result_df.drop("stored_id")) == expected
    id_pairs = rows_of(result_df, "given_id", "stored_id")
    assert all(
        given_id == stored_id
        for given_id, stored_id in id_pairs
        if given_id is not None
    )
    generated_ids = [stored_id for given_id, stored_id in id_pairs if given_id is None]
    source_ids = {
        row_id for (row_id,) in sql_rows("SELECT id FROM inspection_feed", data_dir)
    }
    assert len(generated_ids) == len(
        {row_id for row_id in generated_ids if row_id > 0} - source_ids
    )

    mixed_df = (
        Workspace(spark, tmp_path).latest_report("mixed_uploads").where("position > 1")
    )
    [(upload_count,)] = sql_rows(
        "SELECT count(DISTINCT upload_id) FROM inspection_feed", data_dir
    )
    assert mixed_df.count() == upload_count - len({row[1] for row in expected})


def test_serial_commits_match_sequential_execution(spark, data_dir):
    skus = group_values_by_load("product.sku", data_dir)
    existing_keys = set(sql_rows("SELECT target_schema, sku FROM products", data_dir))
    key_owners, expected = {}, []
    for commit_order, (load_id, schema) in enumerate(
        sql_rows(LOAD_SCHEMAS_SQL, data_dir)
    ):
        keys = {(schema, sku) for sku in skus[load_id]}
        conflicts = sorted(key_owners[key] for key in keys & key_owners.keys())
        if schema is None:
            expected.append((load_id, "unknown_customer", None, 0))
        elif None in skus[load_id] or len(keys) < len(skus[load_id]):
            expected.append((load_id, "invalid", None, 0))
        elif keys & existing_keys:
            expected.append((load_id, "stored_conflict", None, 0))
        elif conflicts:
            expected.append((load_id, "load_conflict", conflicts[0][1], 0))
        else:
            key_owners |= dict.fromkeys(keys, (commit_order, load_id))
            expected.append((load_id, "committed", None, len(keys)))
    assert rows_of(imports.import_serial_commits(spark, data_dir)) == sorted(expected)


@pytest.mark.parametrize("claims_per_task", [150, 100_000])
def test_resolves_conflicts_for_long_chains_hot_keys_and_large_loads(
    spark, claims_per_task
):
    rng = random.Random(9)
    loads = [("chain", 0, n, {n, n + 1}) for n in range(250)]
    loads += [("hot", rng.randrange(5), 300 + n, {0, n + 1}) for n in range(100)]
    loads += [("mesh", -n, 500 + n, set(rng.sample(range(400), 3))) for n in range(150)]
    loads += [
        ("mesh", -200, 900, set(range(200))),
        ("mesh", -199, 901, set(range(400))),
    ]
    key_owners, expected = {}, []
    for schema, commit_order, load_id, keys in sorted(
        loads, key=lambda load: load[1:3]
    ):
        conflicts = [
            key_owners[schema, key] for key in keys if (schema, key) in key_owners
        ]
        if conflicts:
            expected.append((load_id, min(conflicts)[1]))
        else:
            key_owners |= {(schema, key): (commit_order, load_id) for key in keys}
    rows = [(*load, key) for *load, keys in loads for key in keys]
    claims_df = spark.createDataFrame(
        rows, "target_schema string, turn long, load long, key int"
    )
    assert rows_of(find_blocked_loads(claims_df, claims_per_task)) == sorted(expected)


@pytest.mark.parametrize(
    "job",
    [
        maintenance.merge_new_products,
        maintenance.catalog_upsert,
        maintenance.reset_and_reload,
    ],
)
def test_maintenance_jobs_are_idempotent(spark, odd_dir, tmp_path, job):
    columns = (
        "target_schema",
        "sku",
        "id",
        "category",
        "name",
        "origin",
        "change_kind",
    )
    job(spark, odd_dir, tmp_path)
    first_run_rows = read_product_table(spark, tmp_path, *columns)
    rerun_df = job(spark, odd_dir, tmp_path)
    assert read_product_table(spark, tmp_path, *columns) == first_run_rows
    assert rerun_df.isEmpty() == (job is maintenance.merge_new_products)
    reasons = set(
        rows_of(Workspace(spark, tmp_path).latest_report("left_out"), "refusal")
    )
    assert reasons >= {("no_call",), ("unknown_customer",), ("null_item",)}


def test_empty_upsert_reports_all_existing_rows_as_unchanged(spark, tmp_path):
    data_dir = write_tables(tmp_path, products=EdgeCaseCatalog(1).products())
    job = maintenance.catalog_upsert
    assert_matches_sql(job(spark, data_dir), expected_sql(job), data_dir)


def test_upsert_updates_all_matching_rows_and_rewrites_only_changed_schemas(
    spark, tmp_path
):
    ddl = "target_schema string, sku string, price int"
    table = TargetTable(
        spark, str(tmp_path), f"{ddl}, change_kind string", per_schema=True
    )
    table.append(
        spark.createDataFrame([("a", "x", 1), ("a", "x", 2), ("b", "x", 1)], ddl)
    )
    original_files = table.read("b").inputFiles()
    updates = [
        ("a", "x", 9, 1),
        ("a", "x", 2, 2),
        ("b", "x", 1, 3),
        ("c", "x", None, 4),
    ]
    updates_df = spark.createDataFrame(updates, f"{ddl}, sent int")
    for _ in range(2):
        merge.upsert(table, updates_df, ["target_schema", "sku"], "sent", ["price"])
    assert (table.version(), table.read("b").inputFiles()) == (2, original_files)
    assert rows_of(table.read().drop("sku")) == [
        ("a", 2, "unchanged"),
        ("a", 2, "updated"),
        ("b", 1, None),
        ("c", None, "inserted"),
    ]


def test_isolation_check_detects_cross_schema_leak_and_cleans_up(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_append = TargetTable.append

    def append_with_lowercase_schema(table, df):
        return original_append(
            table, df.withColumn("target_schema", F.lower("target_schema"))
        )

    monkeypatch.setattr(TargetTable, "append", append_with_lowercase_schema)
    with pytest.raises(VerificationError):
        maintenance.target_isolation_gate(spark, odd_dir, tmp_path)
    probe_table = Workspace(spark, tmp_path).table("isolation_probe", "sku string")
    assert probe_table.commits()
    assert probe_table.read().isEmpty()


def test_import_then_lookup_logs_one_event_per_call(spark, odd_dir, tmp_path, capsys):
    match_count = maintenance.import_then_lookup(spark, odd_dir, tmp_path).count()
    events_df = Workspace(spark, tmp_path).operation_log().table.read()
    calls_sql = """SELECT 'insert', load_id FROM load_calls
               UNION ALL SELECT 'lookup', lookup_id FROM lookup_calls"""
    assert rows_of(events_df, "operation", "call_id") == sorted(
        sql_rows(calls_sql, odd_dir)
    )
    assert events_df.where("(outcome = 'error') != (row_count IS NULL)").isEmpty()
    imported_count = read_product_table(spark, tmp_path, "origin").count(("imported",))
    totals = rows_of(events_df.groupBy("operation").sum("row_count"))
    assert totals == [("insert", imported_count), ("lookup", match_count)]
    stats = (
        metrics.aggregate_timers(events_df)
        .agg(F.sum("calls"), F.min("max_us") > 0)
        .first()
    )
    assert stats == (events_df.count(), True)
    assert f"inserted {imported_count} rows" in capsys.readouterr().out


def test_event_log_matches_reference_implementation(spark, data_dir, tmp_path):
    key_counts = Counter(sql_rows("SELECT target_schema, sku FROM products", data_dir))
    items = group_values_by_load("product", data_dir)
    expected = []
    calls_sql = """SELECT {}, CASE WHEN customer IS NULL THEN 'public' ELSE target_schema END
               FROM {} LEFT JOIN tenant_routes USING (customer)"""
    loads_sql = calls_sql.format(
        "load_id, coalesce(batch_size, 1000), rolled_back", "load_calls"
    )
    for load_id, batch_size, rolled_back, schema in sql_rows(loads_sql, data_dir):
        if schema is None or batch_size < 1 or None in items[load_id]:
            expected.append(("insert", load_id, "error", None, None))
        else:
            key_counts.update(
                (schema, item["sku"]) for item in items[load_id] if not rolled_back
            )
            row_count = len(items[load_id])
            expected.append(
                ("insert", load_id, "success", row_count, -(-row_count // batch_size))
            )
    skus = dict(
        sql_rows("SELECT lookup_id, list(sku) FROM lookup_keys GROUP BY 1", data_dir)
    )
    for lookup_id, schema in sql_rows(
        calls_sql.format("lookup_id", "lookup_calls"), data_dir
    ):
        keys = set(skus.get(lookup_id, []))
        hits = (
            None
            if schema is None or None in keys
            else sum(key_counts[schema, sku] for sku in keys)
        )
        expected.append(
            ("lookup", lookup_id, "error" if hits is None else "success", hits, None)
        )

    events = rows_of(maintenance.operation_event_log(spark, data_dir, tmp_path))
    assert sorted(event[1:6] for event in events) == sorted(expected)
    assert len(
        {event_id for event_id, *_, ts, duration in events if ts and duration > 0}
    ) == len(expected)
    timers_df = Workspace(spark, tmp_path).latest_report("timers")
    assert sum(call_count for (call_count,) in rows_of(timers_df, "calls")) == len(
        expected
    )
