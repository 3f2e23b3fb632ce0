"""Route calls to a target schema by customer or by runtime target."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulkframe.errors import TargetError
from bulkframe.functions.columns import first_match, matches
from bulkframe.operators.feed import Feed
from bulkframe.operators.joins import skew_join
from bulkframe.sources.target_table import SCHEMA

DEFAULT_SCHEMA = "public"


@dataclass(frozen=True)
class TableName:
    """A table name with an optional schema. Neither is trimmed, case-folded or unquoted."""

    table: str
    schema: str | None = None

    def __post_init__(self) -> None:
        if not self.table or not self.table.strip():
            raise TargetError("a table name must not be blank")
        if self.schema is not None and not self.schema.strip():
            raise TargetError("a schema name must not be blank")

    def schema_for(self, target: TableName | None) -> str:
        """Resolve the schema for a call mapped to this table, given its runtime ``target``.

        A runtime target may supply a schema if the mapping has none, but cannot override anything.
        """
        if target is None:
            return self.schema or DEFAULT_SCHEMA
        if target.schema is None:
            raise TargetError("no_schema: a runtime target needs a schema")
        allowed = TableName(self.table, self.schema or target.schema)
        if target != allowed:
            error_code = (
                "schema_conflict" if target.table == self.table else "wrong_table"
            )
            raise TargetError(f"{error_code}: the mapping allows only {allowed}")
        return target.schema


def route_by_runtime_target(calls: DataFrame, table: str) -> DataFrame:
    """Add ``target_schema``, or a ``refusal`` reason, using the rules of `TableName.schema_for`."""
    target = F.col("runtime_target")
    mapped_schema = F.col("mapped_schema")
    requested_schema = target["schema_name"]
    rejection_reason = first_match(
        [
            (None, target.isNull()),
            (
                "no_schema",
                requested_schema.isNull()
                | matches(requested_schema, r"\p{javaWhitespace}*"),
            ),
            ("wrong_table", ~target["table_name"].eqNullSafe(table)),
            ("schema_conflict", mapped_schema != requested_schema),
        ]
    )
    schema = F.when(
        rejection_reason.isNull(),
        F.coalesce(requested_schema, mapped_schema, F.lit(DEFAULT_SCHEMA)),
    )
    return calls.withColumns({SCHEMA: schema, "refusal": rejection_reason})


def route_by_customer(calls: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the ``target_schema`` of each call's customer, or a ``refusal`` reason.

    Calls with a null customer use the default schema. Customers missing from ``routes`` are
    rejected and never fall back to the default.
    """
    joined = skew_join(calls, routes.select("customer", SCHEMA), "customer", "left")
    schema = F.when(F.col("customer").isNull(), DEFAULT_SCHEMA).otherwise(F.col(SCHEMA))
    return joined.withColumns(
        {SCHEMA: schema, "refusal": F.when(schema.isNull(), "unknown_customer")}
    )


def mark_rejected(
    calls: DataFrame, reason: Column | str, condition: Column
) -> DataFrame:
    """Set ``refusal`` to ``reason`` where ``condition`` holds, preserving any existing reason."""
    existing_reason = [F.col("refusal")] if "refusal" in calls.columns else []
    return calls.withColumn(
        "refusal", F.coalesce(*existing_reason, F.when(condition, reason))
    )


def filter_accepted(calls: DataFrame) -> DataFrame:
    """Return the calls or rows with a null ``refusal``, dropping that column."""
    return calls.where(F.col("refusal").isNull()).drop("refusal")


def refused(calls: DataFrame) -> DataFrame:
    """Return the calls or rows with a non-null ``refusal``."""
    return calls.where(F.col("refusal").isNotNull())


def route_rows(feed: Feed, routed_calls: DataFrame) -> DataFrame:
    """Add each call's ``target_schema`` or ``refusal`` to its rows; orphan rows get ``no_call``."""
    rows = feed.of(routed_calls.select(feed.call, SCHEMA, "refusal"), "left").rows
    return mark_rejected(rows, "no_call", F.col(SCHEMA).isNull())


def authorize(calls: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``allowed_schema``, ``asked_schema`` and a ``verdict`` on whether they match."""
    requested_schema = F.coalesce("runtime_target.schema_name", "mapped_schema")
    verdict = F.when(requested_schema != F.col(SCHEMA), "forbidden").otherwise(
        "allowed"
    )
    return route_by_customer(calls, routes).withColumns(
        {
            "allowed_schema": F.col(SCHEMA),
            "asked_schema": requested_schema,
            "verdict": F.coalesce("refusal", verdict),
        }
    )


def totals_by_schema(*counts: DataFrame) -> DataFrame:
    """Union the DataFrames and sum their other columns by ``target_schema``, defaulting to 0.

    The result has one row per schema in the inputs and always includes the default schema.
    """
    default_row = (
        counts[0]
        .sparkSession.range(0, 1, 1, 1)
        .select(F.lit(DEFAULT_SCHEMA).alias(SCHEMA))
    )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        counts,
        default_row,
    )
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in unioned.columns[1:]
    ]
    return unioned.groupBy(SCHEMA).agg(*sums)
