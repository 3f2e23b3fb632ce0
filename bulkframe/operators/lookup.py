"""Look up target rows by large sets of simple or composite keys.

Duplicate lookup keys never multiply rows, all target rows that share a key are returned, and
missing keys return nothing. A key component that is null or does not fit its column type causes
the entire lookup to be rejected. Results are unordered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NullType,
    StringType,
    StructType,
    TimestampNTZType,
)

from bulkframe.errors import InputError, MappingError
from bulkframe.functions.columns import backticked, validate_column_names, named, total
from bulkframe.operators import routing
from bulkframe.operators.constraints import (
    RowRule,
    describe_rule,
    get_first_violations,
    find_violations,
)
from bulkframe.operators.feed import Feed
from bulkframe.operators.joins import skew_join
from bulkframe.sources.folders import save
from bulkframe.sources.target_table import SCHEMA
from bulkframe.sources.workspace import Workspace

NULL_KEY = "null_key"
WRONG_TYPE_KEY = "wrong_type"

# The target's key columns in order, or a mapping from each to the expression that extracts it.
Key = Sequence[str] | Mapping[str, Column]
ResultMapper = Callable[[Column, Column], Column]

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _.-]*")


def key_names(key: Key) -> list[str]:
    """Return the key column names, rejecting an empty list and blank or duplicate names."""
    names = [key] if isinstance(key, str) else list(key)
    validate_column_names(names, "a key")
    return names


def key_values(key: Key) -> dict[str, Column]:
    """Map each key column to the expression that extracts it from the lookup keys."""
    return {
        name: key[name] if isinstance(key, Mapping) else named(name)
        for name in key_names(key)
    }


def stage_keys(keys: Feed, key: Key, target: StructType) -> tuple[Feed, list[RowRule]]:
    """Cast the keys to the target's column types and return them with their validation rules.

    Decimals and floats are rounded to the column type, as in a database. Integers, booleans and
    dates must convert exactly: for an integer column, 1.9 is a type mismatch, not the key 1.
    """
    values = key_values(key)
    _require_columns(target, values)
    source_schema = keys.rows.select(*values.values()).schema
    columns, rules = [], []
    for index, ((name, value), field) in enumerate(zip(values.items(), source_schema)):
        if field.dataType != target[name].dataType:
            null_flag = f"_missing{index}"
            columns += [
                _cast_or_null(value, field.dataType, target[name].dataType).alias(name)
            ]
            columns += [value.isNull().alias(null_flag)]
            rules += [RowRule(NULL_KEY, (name,), F.col(null_flag))]
            rules += [RowRule(WRONG_TYPE_KEY, (name,), named(name).isNull())]
        else:
            columns += [value.alias(name)]
            rules += (
                [RowRule(NULL_KEY, (name,), named(name).isNull())]
                if field.nullable
                else []
            )
    return keys.select(*columns), rules


def null_key_errors(keys: Feed, key: Key) -> DataFrame:
    """Locate the first null key component of each lookup that has one, omitting key values."""
    errors = keys.first_faults({name: named(name).isNull() for name in key_names(key)})
    return keys.locate(errors).select(
        keys.call,
        F.col("position").alias("key_position"),
        F.col("fault").alias("column_name"),
        F.col("faulty_rows").alias("bad_keys"),
        F.col("row_count").alias("staged_keys"),
    )


def find_rows(
    target: DataFrame, keys: DataFrame, key: Sequence[str], *, hot_keys: bool = False
) -> DataFrame:
    """Return the rows of ``target`` whose key is in ``keys``.

    This is a plain semi join, which preserves any bucketing of the target and can handle skew on
    the target side. It cannot handle skew in ``keys``; set ``hot_keys`` to deduplicate them first,
    at the cost of an extra shuffle.
    """
    lookup_keys = keys.select(*map(named, key))
    if hot_keys:
        matched = skew_join(target, lookup_keys.distinct(), key, "left_semi")
    else:
        matched = target.join(lookup_keys, list(key), "left_semi")
    return matched.selectExpr(*map(backticked, target.columns))


def find_listed(target: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Return rows whose ``column`` is in a short list. The filter is pushed down to the scan."""
    values = list(values)
    _require_columns(target.schema, key_names([column]))
    if None in values:
        raise InputError(NULL_KEY, column, values.index(None) + 1)
    if not values or not all(isinstance(value, str) for value in values):
        return target.where(named(column).isin(values))
    # A single SQL string takes one JVM call for thousands of keys, instead of several per key.
    return target.where(
        f"{backticked(column)} IN ({', '.join(map(_text_literal, values))})"
    )


def find_missing_keys(
    requested: DataFrame, matched: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys in ``requested`` that have no match, with their ``times_asked``.

    The job fails if ``matched`` contains a key that was not requested.
    """
    columns = [named(name) for name in key]
    combined = requested.select(*columns, "times_asked").union(
        matched.select(*columns, F.lit(0))
    )
    unexpected_key_error = F.raise_error(
        "a lookup returned a key that it was not asked for"
    )
    return (
        combined.groupBy(*columns)
        .agg(
            F.max("times_asked").alias("times_asked"),
            F.min("times_asked").alias("_least"),
        )
        .where(
            F.when(F.col("times_asked") == 0, unexpected_key_error).otherwise(
                F.col("_least") > 0
            )
        )
        .drop("_least")
    )


class Lookups:
    """A batch of independent lookups against one target.

    The constructor validates every lookup and writes the ``lookups`` report, which lists each
    rejected lookup with its ``refusal`` and the ``key_position`` and ``column_name`` of its first
    error. If ``calls`` is given, with ``target_schema`` and ``refusal`` columns, each lookup is
    scoped to its own schema, keys without a call are ignored, and the report also lists the
    accepted calls.
    """

    def __init__(
        self,
        keys: Feed,
        key: Key,
        target: DataFrame,
        workspace: Workspace,
        calls: DataFrame | None = None,
    ):
        self.target = target
        self.key = key_names(key)
        self._match_on = self.key if calls is None else [SCHEMA, *self.key]
        self._staged, rules = stage_keys(keys, key, target.schema)
        errors = _first_key_errors(
            self._staged, rules or [RowRule(NULL_KEY, (), F.lit(False))]
        )
        evaluated = errors if calls is None else calls.join(errors, keys.call, "left")
        evaluated = routing.mark_rejected(
            evaluated, F.col("fault"), F.col("fault").isNotNull()
        ).drop("fault")
        results = workspace.report("lookups", evaluated)
        self.refused = routing.refused(results)
        self._listed = None
        if calls is not None:
            self._listed = routing.filter_accepted(results).drop(
                "key_position", "column_name"
            )

    @property
    def keys(self) -> DataFrame:
        """The distinct keys of each accepted lookup, with ``times_asked`` and the call."""
        grouped = self._staged.rows.groupBy(self._staged.call, *map(named, self.key))
        return self._of_accepted(grouped.agg(F.count("*").alias("times_asked")))

    @property
    def key_set(self) -> DataFrame:
        """The distinct keys across all accepted lookups."""
        return (
            self._of_accepted(self._staged.rows)
            .select(*map(named, self._match_on))
            .distinct()
        )

    @property
    def calls(self) -> DataFrame:
        """The accepted lookups."""
        if self._listed is None:
            return self.keys.select(self._staged.call).distinct()
        return self._listed

    def found(self) -> DataFrame:
        """Return one row per lookup and matching target row, including the call's columns."""
        return skew_join(self.target, self.keys.drop("times_asked"), self._match_on)

    def found_by_any(self) -> DataFrame:
        """Return the target rows matched by any lookup, preserving duplicates in the target."""
        return skew_join(self.target, self.key_set, self._match_on, "left_semi")

    def outcomes(self, matched: DataFrame) -> DataFrame:
        """Return each lookup with its ``refusal``, or else its ``row_count`` in ``matched``."""
        call = self._staged.call
        counts = matched.groupBy(call).agg(F.count("*").alias("row_count"))
        accepted = self.calls.join(counts, call, "left").fillna({"row_count": 0})
        return accepted.unionByName(self.refused, allowMissingColumns=True)

    def missing(self) -> DataFrame:
        """Return the unmatched keys of each lookup."""
        requested = save(self.keys)
        target_keys = self.target.select(*map(named, self._match_on)).distinct()
        matched = skew_join(target_keys, requested, self._match_on)
        return find_missing_keys(requested, matched, [self._staged.call, *self.key])

    def map_results(
        self, mapper: ResultMapper, result_type: DataType | str
    ) -> DataFrame:
        """Compute one ``result`` per lookup, including lookups with no matches.

        ``mapper(found, staged_keys)`` returns an aggregate over ``found``, the target row as a
        struct, and must ignore nulls like built-in aggregates. Partial aggregation means the rows
        of a large lookup never have to be shuffled to a single task.
        """
        call = self._staged.call
        rows = self.found().select(
            call, F.struct(*map(named, self.target.columns)).alias("found")
        )
        key_counts = self.calls.select(call).join(
            self._staged.rows.groupBy(call).count(), call, "left"
        )
        result = (
            mapper(F.col("found"), total("count")).cast(result_type).alias("result")
        )
        return (
            rows.unionByName(key_counts, allowMissingColumns=True)
            .groupBy(call)
            .agg(result)
        )

    def _of_accepted(self, keys: DataFrame) -> DataFrame:
        feed = self._staged.with_rows(keys)
        return (
            feed.without(self.refused)
            if self._listed is None
            else feed.of(self._listed)
        ).rows


def _require_columns(target: StructType, names: Iterable[str]) -> None:
    for name in names:
        if name not in target.names:
            raise MappingError(f"the target has no column {name!r}")


def _cast_or_null(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast ``value`` to ``target_type``, returning null if it does not fit."""
    cast = value.try_cast(target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, DateType):
        source_type = TimestampNTZType()
    elif isinstance(source_type, (StringType, NullType)):
        return cast
    if isinstance(target_type, (IntegralType, BooleanType, DateType)):
        return F.when(cast.try_cast(source_type) == value.try_cast(source_type), cast)
    return cast


def _first_key_errors(keys: Feed, rules: Sequence[RowRule]) -> DataFrame:
    violations = keys.locate(get_first_violations(keys, find_violations(keys, rules)))
    position = F.col("position").alias("key_position")
    error_code, column = describe_rule(rules, F.col("rule"))
    return violations.select(keys.call, position, column, error_code)


def _text_literal(text: str) -> str:
    if _PLAIN_TEXT.fullmatch(text):
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"
