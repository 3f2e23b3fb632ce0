"""Validate not-null, check, unique and foreign-key constraints before anything is written.

One narrow scan evaluates the row-level rules and foreign keys. Another stacks unique keys of the
same types and validates them together. Validation never shuffles the full items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bulkframe.functions.columns import (
    all_of,
    any_of,
    validate_column_names,
    named,
    label_at,
)
from bulkframe.operators.feed import Feed
from bulkframe.operators.joins import skew_join
from bulkframe.operators.positions import COPIES, expand_runs, number_runs
from bulkframe.sources.target_table import SCHEMA

# SQLSTATE codes that a database reports for each kind of violation.
NOT_NULL_VIOLATION = "23502"
FOREIGN_KEY_VIOLATION = "23503"
UNIQUE_VIOLATION = "23505"
CHECK_VIOLATION = "23514"


@dataclass(frozen=True, eq=False)
class RowRule:
    """A row-level constraint, violated where ``broken`` is true."""

    fault: str
    columns: tuple[str, ...]
    broken: Column


def not_null(column: str) -> RowRule:
    """Build a NOT NULL constraint on ``column``."""
    return RowRule(NOT_NULL_VIOLATION, (column,), named(column).isNull())


def check(column: str, condition: Column) -> RowRule:
    """Build a CHECK constraint on ``column``. As in SQL, a null condition passes."""
    return RowRule(CHECK_VIOLATION, (column,), ~condition)


class Unique:
    """A key must not duplicate an existing row in the schema or an earlier row in the call."""

    fault = UNIQUE_VIOLATION

    def __init__(self, *columns: str):
        validate_column_names(columns, "a unique key")
        self.columns = columns


class ForeignKey:
    """A key without nulls must exist in ``parents``, whose columns have the same names.

    As in a database, parent keys should be unique. Duplicates add work but not new violations.
    """

    fault = FOREIGN_KEY_VIOLATION

    def __init__(self, parents: DataFrame, *columns: str):
        validate_column_names(columns, "a foreign key")
        self.columns = columns
        self.parent_keys = parents.select(*map(named, columns))


Constraint = RowRule | Unique | ForeignKey


def find_violations(
    feed: Feed,
    constraints: Sequence[Constraint],
    existing_rows: DataFrame | None = None,
    calls: DataFrame | None = None,
    *,
    earliest_only: bool = False,
) -> DataFrame:
    """Return the call, order id and ``rule`` (an index into ``constraints``) of each violation.

    ``spared`` is 1 where the first copy of the row is valid and only its duplicates violate the
    rule. A row may be listed more than once. Unique keys are also checked against
    ``existing_rows``; if it has a schema column, only within each call's schema from ``calls``.

    With ``earliest_only``, only the first two rows per call and unique key are checked. That still
    finds every call's first violation, and avoids joining the duplicate keys back to all rows.
    """
    row_rules, unique_by_types = {}, defaultdict(dict)
    for rule_index, rule in enumerate(constraints):
        if isinstance(rule, Unique):
            key_types = tuple(feed.rows.schema[name].dataType for name in rule.columns)
            unique_by_types[key_types][rule_index] = rule
        else:
            row_rules[rule_index] = rule
    violation_dfs = [_find_row_rule_violations(feed, row_rules)] if row_rules else []
    for rules in unique_by_types.values():
        keys = _StackedKeys(feed, rules, existing_rows, calls)
        violation_dfs.append(
            keys.earliest_faults() if earliest_only else keys.all_faults()
        )
    return reduce(DataFrame.unionByName, violation_dfs)


def describe_rule(
    constraints: Sequence[Constraint], rule_index: Column
) -> list[Column]:
    """Return the ``fault`` and ``column_name`` columns for a rule index."""
    column_labels = [", ".join(rule.columns) or None for rule in constraints]
    return [
        label_at([rule.fault for rule in constraints], rule_index).alias("fault"),
        label_at(column_labels, rule_index).cast("string").alias("column_name"),
    ]


def get_first_violations(feed: Feed, violations: DataFrame) -> DataFrame:
    """Return each call's first violation from `find_violations`, as input for `Feed.locate`."""
    first = F.min(
        F.struct(F.col(feed.order).alias("fault_id"), "spared", "rule")
    ).alias("first")
    return violations.groupBy(feed.call).agg(first).select(feed.call, "first.*")


def list_violations(
    feed: Feed, violations: DataFrame, constraints: Sequence[Constraint]
) -> DataFrame:
    """Expand the output of `find_violations` to one row per ``position`` and violated rule."""
    id_columns = [feed.call, feed.order]
    valid_copies = F.col("spared")
    runs = (
        violations.groupBy(*id_columns, "rule")
        .agg(F.min(valid_copies).alias("spared"))
        .join(number_runs(feed.select().rows, feed.order, [feed.call]), id_columns)
        .withColumns(
            {
                "position": F.col("position") + valid_copies,
                COPIES: F.col(COPIES) - valid_copies,
            }
        )
    )
    rule_columns = describe_rule(constraints, F.col("rule"))
    return expand_runs(runs, [feed.call]).select(*id_columns, "position", *rule_columns)


def _all_not_null(columns: Sequence[str]) -> Column:
    return all_of(named(name).isNotNull() for name in columns)


def _find_row_rule_violations(
    feed: Feed, rules: Mapping[int, RowRule | ForeignKey]
) -> DataFrame:
    rows = feed.rows
    predicates = {
        index: rule.broken for index, rule in rules.items() if isinstance(rule, RowRule)
    }
    if len(predicates) < len(rules):
        # Evaluate row rules before the joins to shuffle only their results, not their inputs.
        rows = rows.withColumn("_broken", F.array(F.lit(False), *predicates.values()))
        predicates = {
            index: F.col("_broken")[pos]
            for pos, index in enumerate(predicates, start=1)
        }
    for index in sorted(rules.keys() - predicates.keys()):
        columns = rules[index].columns
        match_column = f"_parent{index}"
        parents = rules[index].parent_keys.withColumn(match_column, F.lit(True))
        rows = skew_join(rows, parents, columns, "left")
        predicates[index] = _all_not_null(columns) & F.col(match_column).isNull()

    violated_rules = F.array_compact(
        F.array(*(F.when(cond, index) for index, cond in predicates.items()))
    )
    invalid_feed = feed.with_rows(rows.where(any_of(predicates.values())))
    return invalid_feed.select(
        F.lit(0).alias("spared"), F.explode(violated_rules).alias("rule")
    ).rows


class _StackedKeys:
    """Unique keys of the same types, one per input row and ``rule``, excluding keys with nulls."""

    def __init__(
        self,
        feed: Feed,
        rules: Mapping[int, Unique],
        existing_rows: DataFrame | None,
        calls: DataFrame | None,
    ):
        self._call = feed.call
        self._order = F.col(feed.order)
        self._order_name = feed.order
        self._rules = rules
        self._stored = existing_rows
        self._scope = (
            [SCHEMA]
            if existing_rows is not None and SCHEMA in existing_rows.columns
            else []
        )
        if self._scope and calls is not None:
            feed = feed.of(calls.select(feed.call, SCHEMA))
        self._used = self._stack(
            feed.rows, *dict.fromkeys([feed.call, *self._scope]), feed.order
        )
        self._key = [name for name in self._used.columns if name != feed.order]

    def earliest_faults(self) -> DataFrame:
        """Check the first two rows per key. Spark limits them before the shuffle, reducing skew."""
        window = Window.partitionBy(self._key).orderBy(self._order)
        ranked = self._used.withColumn("_use", F.row_number().over(window)).where(
            "_use <= 2"
        )
        is_copy = self._order.eqNullSafe(F.lag(self._order).over(window)).cast("int")
        violations = self._with_taken(ranked.withColumn("spared", is_copy)).where(
            "_taken OR _use = 2"
        )
        return violations.select(self._call, self._order, "spared", "rule")

    def all_faults(self) -> DataFrame:
        """Return all key occurrences except the first of each new key, matching on ids alone."""
        id_columns = [self._call, self._order, "rule"]
        occurrences = self._used.select(*id_columns, F.lit(0).alias("spared"))
        first_occurrences = self._holders().select(
            *id_columns, F.lit(1).alias("spared")
        )
        return (
            occurrences.union(first_occurrences)
            .where(F.col(self._call).isNotNull())
            .groupBy(*id_columns)
            .agg(
                F.count_if(F.col("spared") == 0).alias("_uses"),
                F.max("spared").alias("spared"),
            )
            .where("_uses > spared")
            .select(self._call, self._order, "spared", "rule")
        )

    def _holders(self) -> DataFrame:
        """Return each new key's first occurrence per call. Partial aggregation reduces skew."""
        min_order = F.min(self._order).alias(self._order_name)
        if self._stored is not None:
            existing_keys = self._stack(self._stored, *self._scope)
            if existing_keys.dtypes == self._used.select(self._key).dtypes:
                # Each call is a whole schema, so existing and incoming keys can share one shuffle.
                existing_keys = existing_keys.withColumn("_taken", F.lit(True))
                grouped = self._used.unionByName(
                    existing_keys, allowMissingColumns=True
                ).groupBy(self._key)
                return grouped.agg(min_order, F.max("_taken").alias("_taken")).where(
                    "_taken IS NULL"
                )
        return self._with_taken(self._used.groupBy(self._key).agg(min_order)).where(
            "NOT _taken"
        )

    def _with_taken(self, keys: DataFrame) -> DataFrame:
        """Add ``_taken``: whether the key already exists in the stored rows."""
        if self._stored is None:
            return keys.withColumn("_taken", F.lit(False))
        existing_keys = self._stack(self._stored, *self._scope).distinct()
        matched = skew_join(
            keys,
            existing_keys.withColumn("_taken", F.lit(True)),
            existing_keys.columns,
            "left",
        )
        return matched.fillna({"_taken": False})

    def _stack(self, rows: DataFrame, *id_columns: str) -> DataFrame:
        def build_key_struct(index: int, rule: Unique) -> Column:
            values = (
                named(name).alias(f"_key{n}") for n, name in enumerate(rule.columns)
            )
            return F.struct(
                F.when(_all_not_null(rule.columns), index).alias("rule"), *values
            )

        key_structs = F.array(
            *(build_key_struct(index, rule) for index, rule in self._rules.items())
        )
        return rows.select(*id_columns, F.inline(key_structs)).where(
            F.col("rule").isNotNull()
        )
