"""Application-facing API for individual bulk insert and lookup calls."""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from bulkframe.errors import ConflictError, InputError, MappingError, TargetError
from bulkframe.functions import types
from bulkframe.functions.columns import named
from bulkframe.operators import ids, lookup, metrics
from bulkframe.operators.constraints import (
    Constraint,
    RowRule,
    Unique,
    describe_rule,
    find_violations,
)
from bulkframe.operators.feed import Feed
from bulkframe.operators.loads import WriteResult, map_items, select_target_columns
from bulkframe.operators.mapping import TableMapping
from bulkframe.operators.positions import (
    DEFAULT_BATCH_SIZE,
    validate_batch_size,
    number_rows,
)
from bulkframe.operators.routing import TableName
from bulkframe.sources.folders import save, temporary_steps
from bulkframe.sources.target_table import SCHEMA, StagedWrite, TargetTable

_CALL = "_call"
_ORDER = "_order"
_POSITION = "_position"


@dataclass
class _ValidatedInsert:
    """A validated write. ``recheck`` raises on conflicts with rows committed after ``version``."""

    write: StagedWrite
    version: int
    recheck: Callable[[DataFrame], None] | None


class BulkRepository:
    """Bulk inserts and lookups on a table, using one mapping for all of its schemas.

    ``name`` is the mapped table, against which runtime targets are validated. ``constraints`` are
    enforced before each insert. If ``log`` is set, every call is recorded as a metric event.

    A repository can be shared across threads, and its table across processes. Before committing,
    an insert is revalidated against concurrently committed rows, so unique constraints hold at
    every commit and no two inserts generate the same ID.

    DataFrames are unordered, so errors include a row position and batch number only if ``order``
    names an integer column that defines the input order.
    """

    def __init__(
        self,
        table: TargetTable,
        mapping: TableMapping,
        name: TableName,
        *,
        constraints: Sequence[Constraint] = (),
        log: metrics.OperationLog | None = None,
    ):
        self.table = table
        self.mapping = mapping
        self.name = name
        self.constraints = tuple(constraints)
        self.log = log
        self._uncommitted: list[_ValidatedInsert] | None = None

    def insert(
        self,
        items: DataFrame,
        *,
        item: str | None = None,
        order: str | None = None,
        batch_size: int = DEFAULT_BATCH_SIZE,
        target: TableName | None = None,
        label: str | None = None,
        autocommit: bool = False,
    ) -> WriteResult:
        """Atomically insert the rows of ``items``, or their struct column ``item`` if given.

        Raises `InputError` for the first null item, invalid value or constraint violation, and for
        a mix of assigned and generated IDs. With ``autocommit``, which requires ``order``, batches
        before the failed one are still committed. Empty input leaves the table unchanged.

        A ``label`` makes the insert idempotent: once that label is committed, a repeated call
        writes nothing and returns the earlier result. Streaming micro-batches rely on this.
        """
        with metrics.maybe_observe(self.log, metrics.INSERT) as call, temporary_steps():
            validate_batch_size(batch_size)
            schema = self._schema_for(target)
            if (label is not None) + autocommit + (self._uncommitted is not None) > 1:
                raise MappingError(
                    "a label, autocommit and a transaction exclude each other"
                )
            if autocommit and not order:
                raise MappingError("autocommit needs the order of the items")
            if existing_commit := self.table.committed(label):
                return WriteResult.of(existing_commit.row_count, batch_size)

            feed, rules = map_items(_single_call_feed(items, order, item), self.mapping)
            validate = partial(
                _raise_first_violation, ordered=bool(order), batch_size=batch_size
            )
            store = partial(
                self._store, rules=rules, judge=validate, schema=schema, label=label
            )
            with self.mapping.hiding_values(items, item):
                try:
                    result = WriteResult.of(store(feed), batch_size)
                except InputError as error:
                    if autocommit:
                        store(_take_first_rows(feed, (error.batch - 1) * batch_size))
                    raise
            call.row_count, call.batches = result.affected_rows, result.batches
            return result

    def find(
        self,
        keys: DataFrame,
        key: lookup.Key,
        *,
        order: str | None = None,
        target: TableName | None = None,
        hot_keys: bool = False,
    ) -> DataFrame:
        """Return the stored rows whose ``key`` appears in ``keys``; see `find_by_keys`.

        Select ``mapping.restored()`` from the result to rebuild the nested items. If ``log`` is
        set, the result is materialized eagerly so the event can record its row count and duration.
        """
        with metrics.maybe_observe(self.log, metrics.LOOKUP) as call:
            stored = self._rows(self._schema_for(target))
            column_types = {column.name: column.type for column in self.mapping.columns}
            key = {
                name: column_types.get(name, types.TEXT).canonical(value)
                for name, value in lookup.key_values(key).items()
            }
            matches = find_by_keys(stored, keys, key, order=order, hot_keys=hot_keys)
            if self.log is None:
                return matches
            matches = save(matches)
            call.row_count = matches.count()
            return matches

    @contextmanager
    def transaction(self) -> Iterator[BulkRepository]:
        """Yield a repository whose inserts, across all schemas, commit atomically on exit.

        Uncommitted inserts are visible only to that repository and are rolled back if the block
        raises. A nested transaction rolls back only its own inserts, like a savepoint.
        """
        txn = copy.copy(self)
        txn._uncommitted = list(self._uncommitted or [])
        savepoint = len(txn._uncommitted)
        try:
            yield txn
        except BaseException:
            for insert in txn._uncommitted[savepoint:]:
                insert.write.rollback()
            raise
        else:
            self._finish(txn._uncommitted[savepoint:])
        finally:
            txn._uncommitted = self._uncommitted

    def _schema_for(self, target: TableName | None) -> str | None:
        schema = self.name.schema_for(target)
        if self.table.per_schema:
            return schema
        if schema != self.name.schema_for(None):
            raise TargetError("this table is not divided into schemas")
        return None

    def _rows(self, schema: str | None) -> DataFrame:
        staged = [
            _filter_by_schema(insert.write.rows, schema)
            for insert in self._uncommitted or []
        ]
        return reduce(DataFrame.unionByName, staged, self.table.read(schema))

    def _store(
        self,
        feed: Feed,
        rules: Sequence[RowRule],
        judge: Callable[..., None],
        schema: str | None,
        label: str | None,
    ) -> int:
        version = self.table.version()
        stored = self._rows(schema)
        id_column = self.mapping.id_column
        generated = bool(id_column) and self._leaves_ids_open(feed, rules, judge)
        applicable_rules = self._applicable([*rules, *self.constraints], generated)
        judge(feed, applicable_rules, stored)

        rows = self._with_new_ids(feed.rows, stored, schema) if generated else feed.rows
        if schema is not None:
            rows = rows.withColumn(SCHEMA, F.lit(schema))
        write = self.table.stage(select_target_columns(rows, self.table, self.mapping))
        unique_keys = [rule for rule in applicable_rules if isinstance(rule, Unique)]

        def check_conflicts(concurrent_rows: DataFrame) -> None:
            concurrent_rows = _filter_by_schema(concurrent_rows, schema)
            judge(feed, unique_keys, concurrent_rows)
            if (
                generated
                and not lookup.find_rows(
                    concurrent_rows, write.rows, [id_column]
                ).isEmpty()
            ):
                raise ConflictError(
                    "another writer has assigned an id that this insert generated"
                )

        may_conflict = bool(unique_keys) or generated
        self._finish(
            [
                _ValidatedInsert(
                    write, version, check_conflicts if may_conflict else None
                )
            ],
            label,
        )
        return write.row_count

    def _finish(
        self, inserts: Sequence[_ValidatedInsert], label: str | None = None
    ) -> None:
        if self._uncommitted is not None:
            self._uncommitted.extend(inserts)
            return
        to_recheck = [insert for insert in inserts if insert.recheck]
        with ExitStack() as stack:
            writes = [stack.enter_context(insert.write) for insert in inserts]
            while not self.table.committed(label):
                version = self.table.version()
                for insert in to_recheck:
                    if insert.version < version:
                        insert.recheck(self.table.read_since(insert.version))
                        insert.version = version
                with suppress(ConflictError):
                    self.table.commit(
                        writes, label=label, based_on=version if to_recheck else None
                    )
                    return

    def _applicable(
        self, rules: Sequence[Constraint], generated: bool
    ) -> list[Constraint]:
        """Return the rules to enforce, excluding those on the ID column if IDs are generated."""
        input_mapping = self.mapping.without_id() if generated else self.mapping
        omitted_columns = set(self.mapping.names) - set(input_mapping.names)
        return [rule for rule in rules if omitted_columns.isdisjoint(rule.columns)]

    def _leaves_ids_open(
        self, feed: Feed, rules: Sequence[RowRule], judge: Callable[..., None]
    ) -> bool:
        id_column = self.mapping.id_column
        policy = ids.infer_id_policies(feed, id_column).first()
        if policy is None:
            return False
        generated = policy.id_policy == ids.GENERATED
        if policy.fault_id is not None:
            violates_policy = ids.is_generated(feed.rows, id_column) != generated
            mixed_id_rule = RowRule("mixed_id_policy", (id_column,), violates_policy)
            judge(feed, [*self._applicable(rules, generated=True), mixed_id_rule])
        return generated

    def _with_new_ids(
        self, rows: DataFrame, stored: DataFrame, schema: str | None
    ) -> DataFrame:
        id_column = self.mapping.id_column
        id_type = self.mapping[id_column].type
        default = self.table.defaults.get(
            id_column, F.uuid() if id_type == types.UUID else None
        )
        # Materialize before use so that a task retry cannot assign different IDs.
        if default is not None:
            return save(
                rows.withColumn(id_column, F.lit(default).cast(id_type.spark_type))
            )
        if not isinstance(id_type.spark_type, IntegralType):
            raise MappingError(
                f"the table has no default with which to generate {id_column!r}"
            )
        indexed = save(
            rows.drop(id_column).withColumn(_ORDER, F.monotonically_increasing_id())
        )
        reserve = partial(self.table.reserve_ids, indexed.count(), schema=schema)
        with_ids = ids.generate_ids(
            indexed, id_column, _ORDER, stored.select(named(id_column)), reserve
        )
        overflow_error = F.raise_error(f"the ids of column {id_column!r} are used up")
        typed_id = F.coalesce(
            named(id_column).try_cast(id_type.spark_type), overflow_error
        )
        return with_ids.withColumn(id_column, typed_id)


def find_by_keys(
    target: DataFrame,
    keys: DataFrame,
    key: lookup.Key,
    *,
    order: str | None = None,
    hot_keys: bool = False,
) -> DataFrame:
    """Return the ``target`` rows whose ``key`` appears in ``keys``, compared in the target's types.

    Raises `InputError` for the first key component that is null or invalid for its column type,
    since a join would silently return no match. The validation scan is skipped if the schema of
    ``keys`` rules out both cases. For ``hot_keys``, see `lookup.find_rows`.
    """
    staged_keys, rules = lookup.stage_keys(
        _single_call_feed(keys, order), key, target.schema
    )
    _raise_first_violation(staged_keys, rules, ordered=bool(order))
    return lookup.find_rows(
        target, staged_keys.rows, lookup.key_names(key), hot_keys=hot_keys
    )


def _single_call_feed(
    rows: DataFrame, order: str | None, item: str | None = None
) -> Feed:
    sort_key: Column = named(order) if order else F.lit(0)
    return Feed(
        rows.withColumns({_CALL: F.lit(0), _ORDER: sort_key}), _CALL, _ORDER, item
    )


def _take_first_rows(feed: Feed, count: int) -> Feed:
    numbered = number_rows(feed.rows, _ORDER, name=_POSITION)
    return feed.with_rows(
        save(numbered.where(F.col(_POSITION) <= count).drop(_POSITION))
    )


def _filter_by_schema(rows: DataFrame, schema: str | None) -> DataFrame:
    return rows if schema is None else rows.where(F.col(SCHEMA) == schema)


def _raise_first_violation(
    feed: Feed,
    rules: Sequence[Constraint],
    stored: DataFrame | None = None,
    *,
    ordered: bool,
    batch_size: int | None = None,
) -> None:
    if not rules:
        return
    stored = None if stored is None else stored.drop(SCHEMA)
    violations = find_violations(feed, rules, stored, earliest_only=True).orderBy(
        _ORDER, "spared", "rule"
    )
    first = violations.select(
        _ORDER, "spared", *describe_rule(rules, F.col("rule"))
    ).first()
    if first is None:
        return
    position = batch = None
    if ordered:
        position = (
            feed.rows.where(F.col(_ORDER) < first[_ORDER]).count() + first.spared + 1
        )
        batch = batch_size and WriteResult.of(position, batch_size).batches
    raise InputError(first.fault, first.column_name, position, batch)
