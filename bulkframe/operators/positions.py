"""Row numbering and batch assignment in input order, for groups of any size.

``row_number`` over a load would sort the whole load in one task. Instead, the ordering ids are
bucketed into ranges by their high bits. A first pass over only the key columns counts the rows per
range; a row's position is the total size of all preceding ranges plus its row number within its own
range. If there are too many ranges to sum in one task, they are bucketed recursively.

Range boundaries depend only on the ids, so numbering is deterministic across task retries, and a
range holds at most 2**16 ids regardless of their distribution. Only duplicate ids can skew a range.
In that case, identical rows are collapsed into a *run* (one row with its count in `COPIES`), then
numbered and expanded again in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from bulkframe.errors import MappingError
from bulkframe.functions.columns import ceil_div, int_div, named
from bulkframe.sources.folders import save

DEFAULT_BATCH_SIZE = 1000

# Column holding the number of identical rows that a run represents.
COPIES = "_copies"

# Maximum number of rows to sort directly in a single window partition.
WINDOW_ROWS = 2**17

_RANGE_SHIFTS = (40, 16, 0)
_RUN_CHUNK_ROWS = 2**14


def validate_batch_size(batch_size: int) -> int:
    """Return ``batch_size`` if it is a positive integer, otherwise raise `MappingError`."""
    if (
        isinstance(batch_size, bool)
        or not isinstance(batch_size, int)
        or batch_size < 1
    ):
        raise MappingError("the batch size must be a whole number of at least 1")
    return batch_size


def number_rows(
    rows: DataFrame, order: str, group_cols: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add each row's 1-based position within its group, sorted by the integer id ``order``.

    Ties on the id are broken by the remaining columns.
    """
    ranges = _WeightedRanges(rows, F.lit(1), _range_levels([named(order)]), group_cols)
    ties = _content_columns(rows, [*group_cols, order])
    if ranges.heaviest <= WINDOW_ROWS:
        return ranges.place(rows, F.lit(1), name, first=1, ties=ties)
    runs = fold_copies(rows, [*group_cols, order])
    return expand_runs(
        ranges.place(runs, F.col(COPIES), name, first=1, ties=ties), group_cols, name
    )


def assign_batches(
    rows: DataFrame,
    order: str,
    batch_size: Column | int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based ``position`` and ``batch_no``. Only a group's last batch may be partial."""
    size = (
        batch_size
        if isinstance(batch_size, Column)
        else validate_batch_size(batch_size)
    )
    return number_rows(rows, order, group_cols).withColumn(
        "batch_no", ceil_div(F.col("position"), size)
    )


def running_total(
    rows: DataFrame,
    weight: Column,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    *,
    ties: Sequence[Column] = (),
) -> DataFrame:
    """Add ``before``: the sum of ``weight`` over the preceding rows in the same group.

    ``order`` holds integer sort keys that must be nearly unique per group; ``ties`` breaks ties.
    """
    return _WeightedRanges(rows, weight, _range_levels(order), group_cols).place(
        rows, weight, "before", ties=ties
    )


def fold_copies(rows: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Deduplicate rows, with ``ids`` first and counts in `COPIES`. Uses map-side aggregation."""
    content_cols = [
        col.alias(f"_content{i}") for i, col in enumerate(_content_columns(rows, ids))
    ]
    value_fields = [field for field in rows.schema if field.name not in ids]
    float_aggs = [
        F.first(named(field.name)).alias(field.name)
        for field in value_fields
        if _is_float(field)
    ]
    value_cols = [
        named(field.name if _is_float(field) else f"_content{i}").alias(field.name)
        for i, field in enumerate(value_fields)
    ]
    deduplicated = rows.groupBy(*map(named, ids), *content_cols).agg(
        *float_aggs, F.count("*").alias(COPIES)
    )
    return deduplicated.select(*map(named, ids), *value_cols, COPIES)


def number_runs(
    rows: DataFrame, order: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Collapse duplicate rows into runs and add each run's starting ``position``."""
    ranges = _WeightedRanges(rows, F.lit(1), _range_levels([named(order)]), group_cols)
    return ranges.place(
        fold_copies(rows, [*group_cols, order]), F.col(COPIES), "position", first=1
    )


def expand_runs(
    runs: DataFrame, group_cols: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Explode runs into one row per position. Long runs are chunked and repartitioned first."""
    first, chunk_id = F.col(name), F.col("_stretch")
    last = first + F.col(COPIES) - 1
    chunk_ids = F.sequence(
        int_div(first, _RUN_CHUNK_ROWS), int_div(last, _RUN_CHUNK_ROWS)
    )
    chunk_start = chunk_id * _RUN_CHUNK_ROWS
    positions = F.sequence(
        F.greatest(first, chunk_start),
        F.least(last, chunk_start + (_RUN_CHUNK_ROWS - 1)),
    )
    return (
        runs.withColumn("_stretch", F.explode(chunk_ids))
        .repartition(*map(named, group_cols), chunk_id)
        .withColumn(name, F.explode(positions))
        .drop(COPIES, "_stretch")
    )


def _content_columns(rows: DataFrame, ids: Sequence[str]) -> list[Column]:
    """Return the non-id columns, floats as strings since Spark compares and groups -0.0 as 0.0."""
    value_fields = (field for field in rows.schema if field.name not in ids)
    return [
        named(f.name).cast("string") if _is_float(f) else named(f.name)
        for f in value_fields
    ]


def _is_float(field: StructField) -> bool:
    return isinstance(field.dataType, (FloatType, DoubleType))


def _range_levels(order: Sequence[Column]) -> list[Column]:
    """Return range expressions for each sort key, coarsest first and ending with the key itself."""
    return [
        F.shiftright(key.cast("bigint"), bits)
        for key in order
        for bits in _RANGE_SHIFTS
    ]


def _preceding_weight(
    weight: Column, group_cols: Sequence[str], order: Sequence[Column]
) -> Column:
    window = Window.partitionBy(*map(named, group_cols)).orderBy(*order)
    return F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0)) - weight


class _WeightedRanges:
    """Ranges defined by all but the last of ``range_exprs``, with weights summed in one pass."""

    def __init__(
        self,
        rows: DataFrame,
        weight: Column,
        range_exprs: Sequence[Column],
        group_cols: Sequence[str],
    ):
        *coarse_exprs, self._order = range_exprs
        self._columns = {
            f"_range{level}of{len(range_exprs)}": expr
            for level, expr in enumerate(coarse_exprs)
        }
        self._keys = [*group_cols, *self._columns]
        ranges = rows.withColumns(self._columns).groupBy(*map(named, self._keys))
        size = F.col("_size")
        sizes = save(ranges.agg(F.sum(weight).alias("_size")))
        range_count, self.heaviest = sizes.agg(
            F.count("*"), F.coalesce(F.max(size), F.lit(0))
        ).first()

        levels = [F.col(name) for name in self._columns]
        if range_count <= WINDOW_ROWS or len(levels) == 1:
            offsets = sizes.withColumn(
                "_first", _preceding_weight(size, group_cols, levels)
            )
        else:
            offsets = _WeightedRanges(sizes, size, levels, group_cols).place(
                sizes, size, "_first"
            )
        self._starts = offsets.select(
            *map(named, self._keys), F.col("_first").alias("_start")
        )

    def place(
        self,
        rows: DataFrame,
        weight: Column,
        name: str,
        first: int = 0,
        ties: Sequence[Column] = (),
    ) -> DataFrame:
        """Add the column ``name``: ``first`` plus the total weight of the preceding rows."""
        if name in rows.columns:
            raise MappingError(f"the rows already have a column {name!r}")
        offset = F.coalesce(
            "_start", F.raise_error("a row with a null order or group has no place")
        )
        return (
            rows.withColumns(self._columns)
            .withColumn(
                name, _preceding_weight(weight, self._keys, [self._order, *ties])
            )
            .join(self._starts, self._keys, "left")
            .withColumn(name, offset + F.col(name) + first)
            .drop("_start", *self._columns)
        )
