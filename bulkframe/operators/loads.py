"""Run many insert calls in one job, each with its own outcome.

Every call is validated first, using only ids and keys. The items of all successful calls are then
written in a single commit, so rows from a failed call are never visible.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulkframe.errors import verify_count
from bulkframe.functions.columns import ceil_div, named, total
from bulkframe.operators import metrics, routing
from bulkframe.operators.constraints import (
    Constraint,
    RowRule,
    Unique,
    describe_rule,
    get_first_violations,
    not_null,
    find_violations,
)
from bulkframe.operators.feed import Feed
from bulkframe.operators.joins import skew_join
from bulkframe.operators.mapping import TableMapping
from bulkframe.operators.positions import (
    COPIES,
    DEFAULT_BATCH_SIZE,
    fold_copies,
    number_rows,
)
from bulkframe.sources.folders import rebalance_for_write, save, temporary_steps
from bulkframe.sources.target_table import SCHEMA, TargetTable, commit_both
from bulkframe.sources.workspace import Workspace

OK = "ok"
LOADED = "loaded"

_NULL_ITEM = "_null_item"


@dataclass(frozen=True)
class WriteResult:
    """Row and batch counts of a successful insert."""

    affected_rows: int
    batches: int

    def __post_init__(self) -> None:
        if (
            not min(1, self.affected_rows) <= self.batches <= self.affected_rows
            or self.batches < 0
        ):
            raise ValueError(
                f"{self.affected_rows} rows cannot make {self.batches} batches"
            )

    @classmethod
    def of(cls, rows: int, batch_size: int) -> WriteResult:
        """Build the result for ``rows`` split into batches, where only the last may be partial."""
        return cls(rows, -(-rows // batch_size))


def map_items(feed: Feed, mapping: TableMapping) -> tuple[Feed, list[RowRule]]:
    """Return the flattened feed and its base rules: the null item check, then the mapping rules."""
    items = feed.select(
        *mapping.values(feed.rows, feed.item), feed.null_item.alias(_NULL_ITEM)
    )
    type_rules = [
        RowRule("wrong_type", (name,), check)
        for name, check in mapping.misfits().items()
    ]
    not_null_rules = [
        not_null(column.name) for column in mapping.columns if not column.nullable
    ]
    return items, [
        RowRule("null_item", (), F.col(_NULL_ITEM)),
        *type_rules,
        *not_null_rules,
    ]


def drop_null_items(feed: Feed, workspace: Workspace) -> Feed:
    """Drop rows with a null item and write their ids to the ``null_items`` report."""
    workspace.report(
        "null_items", rebalance_for_write(feed.where(feed.null_item).select().rows)
    )
    return feed.where(~feed.null_item)


def evaluate_loads(
    calls: DataFrame,
    feed: Feed,
    mapping: TableMapping,
    constraints: Sequence[Constraint] = (),
    stored: DataFrame | None = None,
    *,
    autocommit: bool = False,
) -> DataFrame:
    """Determine the outcome of each call independently of the others, without writing anything.

    ``calls`` may include ``refusal``, ``batch_size`` and ``target_schema`` columns. ``outcome`` is
    the rejection reason, ``bad_batch_size``, the error code of the first invalid item or ``ok``.
    Item errors set ``error_position``, ``error_column`` and ``failed_batch``; successful calls set
    ``affected_rows`` and ``batches``. ``rows_kept`` is the number of rows the call commits: after
    an error it is zero, or with ``autocommit`` the rows in the batches before the failed one.
    """
    size_columns = [F.col("batch_size")] if "batch_size" in calls.columns else []
    batch_size = F.col("batch_size")
    calls = calls.withColumn(
        "batch_size", F.coalesce(*size_columns, F.lit(DEFAULT_BATCH_SIZE))
    )
    calls = routing.mark_rejected(calls, "bad_batch_size", batch_size < 1)

    items, rules = map_items(feed, mapping)
    rules = [*rules, *constraints]
    violations = find_violations(
        items, rules, stored, routing.filter_accepted(calls), earliest_only=True
    )
    call_stats = items.locate(get_first_violations(items, violations), all_calls=True)
    call_stats = call_stats.select("*", *describe_rule(rules, F.col("rule"))).drop(
        "rule"
    )

    is_accepted = F.col("refusal").isNull()
    error_position = F.when(is_accepted, F.col("position") + F.col("spared"))
    failed_batch = F.when(is_accepted, ceil_div(error_position, batch_size))
    affected_rows = F.when(
        is_accepted & F.col("fault").isNull(), F.coalesce("row_count", F.lit(0))
    )
    autocommitted_rows = [(failed_batch - 1) * batch_size] if autocommit else []
    return calls.join(call_stats, feed.call, "left").select(
        *(name for name in calls.columns if name != "refusal"),
        F.coalesce("refusal", "fault", F.lit(OK)).alias("outcome"),
        error_position.alias("error_position"),
        F.when(is_accepted, F.col("column_name")).alias("error_column"),
        failed_batch.alias("failed_batch"),
        affected_rows.alias("affected_rows"),
        F.when(is_accepted, ceil_div(affected_rows, batch_size)).alias("batches"),
        F.coalesce(affected_rows, *autocommitted_rows, F.lit(0)).alias("rows_kept"),
    )


def successful_items(feed: Feed, mapping: TableMapping, results: DataFrame) -> Feed:
    """Return the mapped items of calls with outcome ``ok``, with their target schema if present."""
    successful_calls = _select_call_targets(results.where(F.col("outcome") == OK), feed)
    return feed.select(*mapping.values(feed.rows, feed.item)).of(successful_calls)


def rows_kept(results: DataFrame) -> int:
    """Return the total number of rows that the evaluated calls commit to their targets."""
    return results.agg(total("rows_kept")).first()[0]


@temporary_steps()
def insert_loads(
    calls: DataFrame,
    feed: Feed,
    mapping: TableMapping,
    table: TargetTable,
    workspace: Workspace,
    constraints: Sequence[Constraint] = (),
    stored: DataFrame | None = None,
    *,
    autocommit: bool = False,
    log: metrics.OperationLog | None = None,
) -> DataFrame:
    """Validate each call, append the rows it commits to ``table`` and return the ``loads`` report.

    Call and order ids are also written if the table has columns for them. Nothing is committed
    unless the written row count matches the reported count. Rows of calls with ``rolled_back``
    set to true are staged as usual and then rolled back. When validating against ``stored`` rows,
    a concurrent commit by another writer raises `ConflictError`. If ``log`` is given, each call
    is recorded as a metric event.
    """
    start_us = metrics.clock()
    version = None if stored is None else table.version()
    with mapping.hiding_values(feed.rows, feed.item):
        evaluated = evaluate_loads(
            calls, feed, mapping, constraints, stored, autocommit=autocommit
        )
        results = workspace.report("loads", evaluated)

        def get_rows_to_write(call_results: DataFrame) -> DataFrame:
            rows = successful_items(feed, mapping, call_results).rows
            if autocommit:
                rows = rows.unionByName(
                    _items_committed_before_failure(feed, mapping, call_results)
                )
            return select_target_columns(rows, table, mapping)

        to_commit = results
        if "rolled_back" in calls.columns:
            to_roll_back = results.where("rolled_back")
            table.stage(
                get_rows_to_write(to_roll_back), rows_kept(to_roll_back)
            ).rollback()
            to_commit = results.where("rolled_back IS NOT TRUE")
        table.append(
            get_rows_to_write(to_commit),
            expected_rows=rows_kept(to_commit),
            based_on=version,
        )
    if log:
        error = F.nullif("outcome", F.lit(OK))
        outcomes = results.select(feed.call, error, "affected_rows", "batches")
        log.record_calls(metrics.INSERT, start_us, outcomes)
    return results


@temporary_steps()
def insert_with_quarantine(
    calls: DataFrame,
    feed: Feed,
    mapping: TableMapping,
    table: TargetTable,
    quarantine: TargetTable,
    constraints: Sequence[Constraint],
    stored: DataFrame | None = None,
) -> None:
    """Validate each distinct item and append it to ``table``, or to ``quarantine`` with a reason.

    Unique constraints are checked last, across all calls for a schema, and only on items that pass
    every other rule. An item quarantined for another reason therefore never blocks a valid one.
    """
    items, rules = map_items(feed, mapping)
    rules += [
        constraint for constraint in constraints if not isinstance(constraint, Unique)
    ]
    deduplicated = _deduplicate_items(
        items, _first_violation_per_item(items, rules, None)
    )
    routed = routing.route_rows(items.with_rows(deduplicated), calls)
    prechecked = save(
        routed.withColumn("disposition", F.coalesce("refusal", "fault")).drop("fault")
    )

    evaluated = prechecked
    is_valid = F.col("disposition").isNull()
    unique_keys = [
        constraint for constraint in constraints if isinstance(constraint, Unique)
    ]
    if unique_keys:
        candidates = Feed(evaluated.where(is_valid), SCHEMA, feed.order)
        unique_violations = save(
            _first_violation_per_item(candidates, unique_keys, stored)
        )
        evaluated = evaluated.join(unique_violations, feed.order, "left")
        evaluated = evaluated.withColumn(
            "disposition", F.coalesce("disposition", "fault")
        )

    rejected = select_target_columns(
        rebalance_for_write(evaluated.where(~is_valid)), quarantine, mapping
    )
    with (
        table.stage(
            select_target_columns(evaluated.where(is_valid), table, mapping)
        ) as loaded,
        quarantine.stage(rejected) as quarantined,
    ):
        verify_count(
            "items placed", prechecked.count(), loaded.row_count + quarantined.row_count
        )
        commit_both(quarantine, quarantined, table, loaded)


def select_target_columns(
    rows: DataFrame, table: TargetTable, mapping: TableMapping
) -> DataFrame:
    """Select the columns of ``rows`` that are in the mapping or in the schema of ``table``."""
    target_columns = {*mapping.names, *table.columns.names}
    return rows.select([named(name) for name in rows.columns if name in target_columns])


def _select_call_targets(
    calls: DataFrame, feed: Feed, *extra_columns: Column | str
) -> DataFrame:
    return calls.select(feed.call, *({SCHEMA} & set(calls.columns)), *extra_columns)


def _items_committed_before_failure(
    feed: Feed, mapping: TableMapping, results: DataFrame
) -> DataFrame:
    """Return the items that calls committed before failing. Only those calls get row numbers."""
    partial_calls = results.where((F.col("outcome") != OK) & (F.col("rows_kept") > 0))
    items = feed.select(*mapping.values(feed.rows, feed.item))
    rows = items.of(_select_call_targets(partial_calls, feed, "rows_kept")).rows
    numbered = number_rows(rows, feed.order, [feed.call], "_position")
    return numbered.where(F.col("_position") <= F.col("rows_kept")).drop(
        "_position", "rows_kept"
    )


def _deduplicate_items(items: Feed, violations: DataFrame) -> DataFrame:
    """Deduplicate the rows and attach the ``fault`` for each order id.

    Only rows with a duplicate id are shuffled for deduplication. Those ids are materialized with
    the invalid ones, so Spark knows the set is small and can avoid shuffling all rows for the join.
    """
    order = items.order
    duplicate_flags = items.rows.groupBy(order).agg(
        (F.count("*") > 1).alias("_repeated")
    )
    flagged_ids = save(
        duplicate_flags.where("_repeated").join(violations, order, "full")
    )
    rows = skew_join(items.rows, flagged_ids, order, "left")
    needs_dedup = F.coalesce("_repeated", F.col(order).isNull())
    deduplicated = fold_copies(rows.where(needs_dedup), [order]).drop(COPIES)
    return rows.where(~needs_dedup).unionByName(deduplicated).drop("_repeated")


def _first_violation_per_item(
    feed: Feed, constraints: Sequence[Constraint], stored: DataFrame | None
) -> DataFrame:
    error_code, _ = describe_rule(constraints, F.min("rule"))
    return (
        find_violations(feed, constraints, stored).groupBy(feed.order).agg(error_code)
    )
