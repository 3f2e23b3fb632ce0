"""Tests for insert and lookup results, validation, targets, transactions, IDs and metrics."""

from __future__ import annotations

import re
import threading
import traceback
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bulkframe import (
    BulkRepository,
    ColumnSpec,
    ConversionError,
    ForeignKey,
    InputError,
    MappingError,
    OperationLog,
    TableMapping,
    TableName,
    TargetError,
    TargetTable,
    Unique,
    WriteResult,
    catch_up,
    check,
    find_by_keys,
    not_null,
    types,
)
from bulkframe.operators import lookup, metrics
from bulkframe.sources.tables import SCHEMAS
from tests.helpers import rows_of
from tests.odd_catalog import SAMPLE_UUID

MAPPING = TableMapping.of(id=types.BIGINT, value=types.TEXT)
TABLE_NAME = TableName("entry")
NORTH = TableName("entry", "north")
SOUTH = TableName("entry", "South Side")


@pytest.fixture
def table(spark, tmp_path):
    return TargetTable(spark, f"{tmp_path}/entry", MAPPING.schema, per_schema=True)


@pytest.fixture
def repository(table):
    return BulkRepository(table, MAPPING, TABLE_NAME)


@pytest.fixture
def entries(spark):
    """Return a factory for DataFrames of (id, value) pairs, with ``sent`` as the order column."""
    return lambda *pairs: spark.createDataFrame(
        [(10 * index, *pair) for index, pair in enumerate(pairs)],
        "sent int, id long, value string",
    )


@pytest.fixture
def unreadable(entries):
    return entries((1, "a")).where(F.raise_error("a row was read").isNull())


def capture_error_details(func, *args, **kwargs) -> tuple:
    with pytest.raises(InputError) as exc_info:
        func(*args, **kwargs)
    return exc_info.value.fault, exc_info.value.column, exc_info.value.position


def test_insert_returns_row_and_batch_counts(spark, repository, table):
    items_df = spark.range(20_000).withColumn("value", F.lit("v"))
    assert repository.insert(items_df, batch_size=777) == WriteResult(20_000, 26)
    assert repository.insert(items_df.where("id <= 1000")) == WriteResult(1001, 2)
    assert table.read("public").count() == 21_001


def test_empty_insert_creates_no_commit(repository, table, entries):
    assert repository.insert(entries()) == WriteResult(0, 0)
    assert table.commits() == []


def test_insert_rejects_null_item_and_reports_position(spark, repository, table):
    rows = [(5, (1, "a")), (5, (1, "a")), (9, None), (7, (None, None))]
    items_df = spark.createDataFrame(
        rows, "sent int, item struct<id: long, value: string>"
    )
    assert capture_error_details(
        repository.insert, items_df, item="item", order="sent"
    ) == ("null_item", None, 4)
    assert capture_error_details(repository.insert, items_df, item="item") == (
        "null_item",
        None,
        None,
    )
    assert table.commits() == []


@pytest.mark.parametrize(
    ("second", "expected"),
    [
        ((3, None), ("23502", "value", 2)),
        ((-3, "c"), ("23514", "id", 2)),
        ((1, "c"), ("23505", "id", 2)),
        ((2, "c"), ("23505", "id", 2)),
        ((3, "orphan"), ("23503", "value", 2)),
    ],
)
def test_constraint_violation_inserts_no_rows(spark, table, entries, second, expected):
    parents_df = spark.createDataFrame([("a",), ("b",), ("c",)], "value string")
    positive_id_check = check("id", F.col("id") > 0)
    constraints = [
        not_null("value"),
        positive_id_check,
        Unique("id"),
        ForeignKey(parents_df, "value"),
    ]
    repository = BulkRepository(table, MAPPING, TABLE_NAME, constraints=constraints)
    repository.insert(entries((1, "a")))
    assert (
        capture_error_details(
            repository.insert, entries((2, "b"), second), order="sent"
        )
        == expected
    )
    assert table.read().count() == 1


def test_insert_rejects_type_mismatch_and_reports_column(table, entries):
    char_mapping = TableMapping.of(id=types.BIGINT, value=types.CHARACTER)
    insert = BulkRepository(table, char_mapping, TABLE_NAME).insert
    assert capture_error_details(
        insert, entries((1, "a"), (2, "bc")), order="sent"
    ) == ("wrong_type", "value", 2)


def test_targets_sharing_a_mapping_are_isolated(repository, entries):
    repository.insert(entries((1, "n"), (2, "n")), target=NORTH)
    repository.insert(entries((1, "s")), target=SOUTH)
    keys_df = entries((1, None), (2, None))
    assert rows_of(repository.find(keys_df, ["id"], target=SOUTH)) == [
        ("South Side", 1, "s")
    ]
    assert repository.find(keys_df, ["id"], target=NORTH).count() == 2
    assert repository.find(keys_df, ["id"]).count() == 0


@pytest.mark.parametrize(
    ("mapped", "target", "fault"),
    [
        (TABLE_NAME, TableName("entry"), "no_schema"),
        (TABLE_NAME, TableName("Entry", "north"), "wrong_table"),
        (NORTH, TableName("other", "south"), "wrong_table"),
        (NORTH, TableName("entry", "North"), "schema_conflict"),
    ],
)
def test_invalid_target_is_rejected_before_reading_input(
    table, unreadable, mapped, target, fault
):
    repository = BulkRepository(table, MAPPING, mapped)
    with pytest.raises(TargetError, match=fault):
        repository.insert(unreadable, target=target)
    with pytest.raises(TargetError, match=fault):
        repository.find(unreadable, ["id"], target=target)


@pytest.mark.parametrize("key", [[], [" "], ["id", "id"], ["absent"]])
def test_invalid_key_columns_are_rejected_before_reading_keys(
    repository, unreadable, key
):
    with pytest.raises(MappingError):
        repository.find(unreadable, key)


def test_micro_batch_inserts_are_idempotent(
    spark, repository, table, entries, tmp_path
):
    items_df = entries((1, "a"), (2, "b"), (3, "c"))
    items_df.coalesce(1).write.option("maxRecordsPerFile", 2).parquet(
        f"{tmp_path}/inbox"
    )
    stream_reader = spark.readStream.schema(items_df.schema).option(
        "maxFilesPerTrigger", 1
    )
    row_counts = []

    def insert_twice(batch_df, label):
        row_counts.extend(
            repository.insert(batch_df, label=label).affected_rows for _ in range(2)
        )

    catch_up(
        stream_reader.parquet(f"{tmp_path}/inbox"), f"{tmp_path}/progress", insert_twice
    )
    assert sorted(row_counts) == [1, 1, 2, 2]
    assert rows_of(table.read(), "id") == [(1,), (2,), (3,)]


def test_transaction_commits_all_schemas_atomically(repository, table, entries):
    with repository.transaction() as transaction:
        transaction.insert(entries((1, "n")), target=NORTH)
        transaction.insert(entries((1, "s")), target=SOUTH)
        assert transaction.find(entries((1, None)), ["id"], target=NORTH).count() == 1
        assert table.read().count() == 0
    assert [commit.row_count for commit in table.commits()] == [2]


def test_error_rolls_back_only_the_nested_transaction(
    repository, table, entries, tmp_path
):
    with repository.transaction() as outer:
        outer.insert(entries((1, "kept")))
        with pytest.raises(KeyError), outer.transaction() as inner:
            inner.insert(entries((2, "undone")))
            raise KeyError
    assert rows_of(table.read(), "value") == [("kept",)]
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_ids_must_be_all_explicit_or_all_generated(table, entries):
    mapping = TableMapping(MAPPING.columns, id_column="id")
    repository = BulkRepository(
        table, mapping, TABLE_NAME, constraints=[not_null("id"), Unique("id")]
    )
    repository.insert(entries((41, "given")))
    repository.insert(entries((None, "open"), (0, "open"), (0, "open")))
    assert rows_of(table.read(), "id") == [(41,), (42,), (43,), (44,)]
    for first_id, other_id in ((None, 7), (7, None)):
        mixed_df = entries((first_id, "a"), (first_id, "b"), (other_id, "c"))
        assert capture_error_details(repository.insert, mixed_df, order="sent") == (
            "mixed_id_policy",
            "id",
            3,
        )


def test_user_columns_do_not_collide_with_report_columns(spark, tmp_path):
    names = ["position", "copies", "count", "rule", "spared", "fault"]
    mapping = TableMapping(
        [ColumnSpec(name, types.INT) for name in ("id", *names)], id_column="id"
    )
    table = TargetTable(spark, str(tmp_path), mapping.schema)
    repository = BulkRepository(
        table, mapping, TABLE_NAME, constraints=[Unique(*names)]
    )
    items_df = spark.createDataFrame([(None, *range(6))], mapping.schema)
    repository.insert(items_df)
    assert rows_of(repository.find(items_df, names)) == [(1, *range(6))]
    assert capture_error_details(repository.insert, items_df)[0] == "23505"


def test_each_call_logs_one_event_and_failures_add_no_rows(
    spark, table, entries, tmp_path
):
    log = OperationLog(
        TargetTable(spark, f"{tmp_path}/events", SCHEMAS["operation_events"])
    )
    repository = BulkRepository(
        table, MAPPING, TABLE_NAME, constraints=[not_null("id")], log=log
    )
    repository.insert(entries((1, "a"), (2, "b"), (3, "c")), batch_size=2)
    repository.insert(entries())
    capture_error_details(repository.insert, entries((None, "d")))
    repository.find(entries((1, None), (3, None)), ["id"])
    log.flush()
    log.flush()
    events_df = log.table.read()
    counters = rows_of(metrics.aggregate_counters(events_df))
    assert counters == [("insert", 2, 3, 2, 1.5), ("lookup", 1, 2, None, 2)]
    failures_df = metrics.failures_by_class(events_df)
    assert rows_of(failures_df, "failure_class", "failures") == [("constraint", 1)]
    assert events_df.count() == 4


def test_lookup_deduplicates_keys_and_returns_all_matching_rows(entries):
    target_df = entries((1, "one-a"), (1, "one-b"), (2, "two"), (None, "none"))
    matched_df = find_by_keys(
        target_df, entries((1, None), (1, None), (99, None)), ["id"]
    )
    assert matched_df.columns == target_df.columns
    assert rows_of(matched_df, "value") == [("one-a",), ("one-b",)]


def test_lookup_matches_full_composite_key_with_special_column_names(spark):
    columns = ["tenant Code", 'order"id.no']
    target_df = spark.createDataFrame(
        [(t, n) for t in ("north", "south") for n in (1, 2)], columns
    )
    keys_df = spark.createDataFrame([("south", 1), ("north", 2)], columns)
    assert rows_of(find_by_keys(target_df, keys_df, columns)) == [
        ("north", 2),
        ("south", 1),
    ]


def test_keys_are_cast_to_target_types(spark):
    target_df = spark.createDataFrame(
        [(Decimal("12.50"),), (Decimal("12.49"),)], "price decimal(9,2)"
    )
    keys_df = spark.createDataFrame(
        [(1, "12.5"), (2, "12.495"), (3, "ten")], "sent int, text string"
    )
    key_exprs = {"price": F.col("text")}
    assert rows_of(find_by_keys(target_df, keys_df.where("sent < 3"), key_exprs)) == [
        (Decimal("12.50"),)
    ]
    assert capture_error_details(
        find_by_keys, target_df, keys_df, key_exprs, order="sent"
    ) == ("wrong_type", "price", 3)


def test_null_key_error_reports_column_without_leaking_values(entries):
    keys_df = entries((1, "fine"), (987654, None), (None, None))
    with pytest.raises(InputError) as exc_info:
        find_by_keys(entries(), keys_df, ["id", "value"], order="sent")
    assert (
        str(exc_info.value) == "input refused: null_key in column 'value' at position 2"
    )


def test_key_list_lookup_matches_staged_lookup_semantics(entries):
    texts = ["it's", "a\\b", "${x}", "') OR ('1'='1", "", "é\n", "plain"]
    target_df = entries(*enumerate([*texts, "other", "PLAIN", None]))
    assert rows_of(
        lookup.find_listed(target_df, "value", texts * 2), "value"
    ) == sorted(zip(texts))
    assert lookup.find_listed(target_df, "id", [0, 0, 99]).count() == 1
    assert lookup.find_listed(target_df, "value", []).count() == 0
    assert capture_error_details(
        lookup.find_listed, target_df, "value", ["a", None]
    ) == ("null_key", "value", 2)


@pytest.mark.parametrize(
    ("stored", "same", "misfit"),
    [
        ("1L", "1.0D", "1.9D"),
        ("1L", "'1'", "'1.9'"),
        ("1Y", "1.00", "257.00"),
        ("true", "1", "2"),
        ("DATE'2025-03-01'", "TIMESTAMP'2025-03-01'", "TIMESTAMP'2025-03-01 10:00'"),
        ("DATE'2025-03-01'", "'2025-03-01'", "'2025-03-01 10:00'"),
    ],
)
def test_lookup_rejects_lossy_key_casts(spark, stored, same, misfit):
    target_df, lossless_df, lossy_df = (
        spark.sql(f"SELECT {literal} AS k") for literal in (stored, same, misfit)
    )
    assert find_by_keys(target_df, lossless_df, ["k"]).count() == 1
    assert capture_error_details(find_by_keys, target_df, lossy_df, ["k"]) == (
        "wrong_type",
        "k",
        None,
    )


def test_lookup_skips_validation_for_non_nullable_keys_of_matching_type(spark):
    unreadable_df = spark.range(3).where(
        F.raise_error(F.col("id").cast("string")).isNull()
    )
    assert find_by_keys(spark.range(3), unreadable_df, ["id"]).columns == ["id"]


def test_declared_types_are_enforced_on_insert_and_lookup(table, entries):
    columns = [
        ColumnSpec("id", types.BIGINT, nullable=False),
        ColumnSpec("value", types.UUID),
    ]
    repository = BulkRepository(
        table, TableMapping(columns), TABLE_NAME, constraints=[Unique("value")]
    )
    assert capture_error_details(repository.insert, entries((None, SAMPLE_UUID))) == (
        "23502",
        "id",
        None,
    )
    repository.insert(entries((1, SAMPLE_UUID.upper())))
    assert capture_error_details(repository.insert, entries((2, SAMPLE_UUID))) == (
        "23505",
        "value",
        None,
    )
    assert rows_of(
        repository.find(entries((0, SAMPLE_UUID.title())), ["value"]), "value"
    ) == [(SAMPLE_UUID,)]


@pytest.mark.parametrize(("autocommit", "kept"), [(False, 0), (True, 4)])
def test_failed_batch_is_reported_and_autocommit_keeps_prior_batches(
    table, entries, autocommit, kept
):
    repository = BulkRepository(table, MAPPING, TABLE_NAME, constraints=[Unique("id")])
    items_df = entries(*((n, "v") for n in (0, 1, 2, 3, 4, 1, 6)))
    with pytest.raises(InputError, match="at position 6, batch 3"):
        repository.insert(items_df, order="sent", batch_size=2, autocommit=autocommit)
    assert rows_of(table.read(), "id") == list(zip(range(kept)))


def test_target_generates_uuid_ids_and_requires_default_for_text_ids(spark, tmp_path):
    items_df = spark.createDataFrame([(None, 1), (None, 2)], "id string, n int")

    def insert_and_get_ids(id_type, **options) -> set[str]:
        columns = [
            ColumnSpec("id", id_type, nullable=False),
            ColumnSpec("n", types.INT),
        ]
        table = TargetTable(
            spark, f"{tmp_path}/{id_type.may_need_quotes}", items_df.schema, **options
        )
        BulkRepository(table, TableMapping(columns, id_column="id"), TABLE_NAME).insert(
            items_df
        )
        return {row.id for row in table.read().collect()}

    assert (
        len(re.findall(types.UUID_PATTERN, " ".join(insert_and_get_ids(types.UUID))))
        == 2
    )
    with pytest.raises(MappingError, match="no default"):
        insert_and_get_ids(types.TEXT)
    custom_ids = insert_and_get_ids(
        types.TEXT, defaults={"id": F.concat(F.lit("own-"), F.uuid())}
    )
    assert [custom_id[:4] for custom_id in custom_ids] == ["own-"] * 2


def test_converter_error_reports_column_and_cause_without_leaking_values(
    table, entries
):
    id_spec = ColumnSpec(
        "id", types.BIGINT, "value", convert=lambda text: text.cast("bigint")
    )
    items_df = entries((1, "not-for-the-log"))
    with pytest.raises(
        ConversionError, match="'id': converter .* CAST_INVALID_INPUT"
    ) as exc_info:
        BulkRepository(table, TableMapping([id_spec]), TABLE_NAME).insert(items_df)
    assert "not-for-the-log" not in "".join(traceback.format_exception(exc_info.value))


@pytest.mark.parametrize(
    ("second", "stored"), [("cd", 4), ("bc", 2)], ids=["apart", "overlapping"]
)
def test_concurrent_writers_keep_keys_and_ids_unique(
    table, entries, tmp_path, monkeypatch, second, stored
):
    mapping = TableMapping(MAPPING.columns, id_column="id")
    repository = BulkRepository(
        table, mapping, TABLE_NAME, constraints=[Unique("value")]
    )
    original_stage = table.stage
    validation_barrier = threading.Barrier(2, timeout=120)

    def stage_after_barrier(df):
        validation_barrier.wait()
        return original_stage(df)

    monkeypatch.setattr(table, "stage", stage_after_barrier)
    with ThreadPoolExecutor(2) as pool:
        input_dfs = (
            entries(*((None, value) for value in values)) for values in ("ab", second)
        )
        futures = [pool.submit(repository.insert, items_df) for items_df in input_dfs]
    error_codes = [future.exception().fault for future in futures if future.exception()]
    ids, values = zip(*rows_of(table.read(), "id", "value"))
    assert len(ids) == len(set(ids)) == len(set(values)) == stored
    assert error_codes == ["23505"] * (stored == 2)
    assert len(list((tmp_path / "entry" / "data").iterdir())) == stored // 2


def test_transaction_is_revalidated_after_concurrent_commit(table, entries):
    repository = BulkRepository(table, MAPPING, TABLE_NAME, constraints=[Unique("id")])
    with pytest.raises(
        InputError, match="23505"
    ), repository.transaction() as transaction:
        transaction.insert(entries((1, "slow")), target=SOUTH)
        transaction.insert(entries((1, "slow")), target=NORTH)
        repository.insert(entries((1, "quick")), target=NORTH)
    assert rows_of(table.read()) == [("north", 1, "quick")]


def test_log_flushes_automatically_and_suppresses_flush_errors(
    spark, tmp_path, monkeypatch
):
    log = OperationLog(
        TargetTable(spark, str(tmp_path), metrics.EVENT_COLUMNS), flush_every=2
    )
    for append_fails in (False, True, False):
        with monkeypatch.context() as patch, log.observe(metrics.LOOKUP):
            if append_fails:
                patch.setattr(log.table, "append", None)
    assert log.table.read().count() == 3
