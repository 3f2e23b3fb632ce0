"""Input rows for many bulk calls, combined so that one Spark job can process them all."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from bulkframe.functions.columns import any_of, first_match, named, label_at
from bulkframe.operators.joins import skew_join


@dataclass(frozen=True)
class Feed:
    """Items or keys, each with the id of its ``call`` and an integer send ``order``.

    Rows that share an ``order`` id are duplicates of one row. Positions within a call are 1-based
    and include duplicates. Any call may be too large for one task, and there may be too many calls
    to broadcast. ``item`` names the struct column that holds the item, if the rows are not flat.
    """

    rows: DataFrame
    call: str
    order: str
    item: str | None = None

    @property
    def null_item(self) -> Column:
        """Whether a row's item is null.

        A plain null check makes Spark read every field of the struct from Parquet. Adding a
        predicate on one field, true for every null item, lets it prune the other nested fields.
        """
        if self.item is None:
            return F.lit(False)
        fields = self.rows.schema[self.item].dataType.fields
        numeric_fields = (
            field for field in fields if isinstance(field.dataType, NumericType)
        )
        probe_field = named(self.item)[next(numeric_fields, fields[0]).name]
        return named(self.item).isNull() & (F.hash(probe_field) == F.hash(F.lit(None)))

    def with_rows(self, rows: DataFrame) -> Feed:
        """Return a copy of this feed with its rows replaced."""
        return replace(self, rows=rows)

    def select(self, *columns: Column | str) -> Feed:
        """Select the call and order columns, plus ``columns``."""
        return Feed(
            self.rows.select(self.call, self.order, *columns), self.call, self.order
        )

    def where(self, condition: Column) -> Feed:
        """Filter the rows by ``condition``."""
        return self.with_rows(self.rows.where(condition))

    def of(self, calls: DataFrame, how: str = "inner") -> Feed:
        """Join the rows to ``calls`` on the call id."""
        return self.with_rows(skew_join(self.rows, calls, self.call, how))

    def without(self, calls: DataFrame) -> Feed:
        """Exclude the rows that belong to ``calls``."""
        return self.of(calls.select(self.call), "left_anti")

    def first_faults(self, conditions: Mapping[str, Column]) -> DataFrame:
        """Return ``fault_id``, ``fault`` and ``faulty_rows`` for each call with an invalid row.

        ``fault_id`` is the order id of the first invalid row, and ``fault`` is the name of the
        first entry in ``conditions`` that the row matches.
        """
        fault_index = first_match(enumerate(conditions.values()))
        return (
            self.rows.where(any_of(conditions.values()))
            .groupBy(self.call)
            .agg(
                F.min(self.order).alias("fault_id"),
                label_at(list(conditions), F.min_by(fault_index, self.order)).alias(
                    "fault"
                ),
                F.count("*").alias("faulty_rows"),
            )
        )

    def locate(self, faults: DataFrame, *, all_calls: bool = False) -> DataFrame:
        """Add the ``position`` of each call's ``fault_id``, and the call's ``row_count``.

        Positions are computed by counting earlier rows, which avoids a sort. With ``all_calls``,
        calls without a fault are also included, with a null position.
        """
        joined = self.select().of(faults, "left" if all_calls else "inner").rows
        preceding_count = F.sum((F.col(self.order) < F.col("fault_id")).cast("bigint"))
        # Aggregate numeric columns, not group by them, so a later join by call needs no shuffle.
        other_fields = (field for field in faults.schema if field.name != self.call)
        numeric_columns = [
            field.name
            for field in other_fields
            if isinstance(field.dataType, NumericType)
        ]
        located = joined.groupBy(
            [name for name in faults.columns if name not in numeric_columns]
        ).agg(
            *(F.max(name).alias(name) for name in numeric_columns),
            (preceding_count + 1).alias("position"),
            F.count("*").alias("row_count"),
        )
        return located.select(*faults.columns, "position", "row_count")
