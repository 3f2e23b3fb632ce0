"""Column expression helpers shared across operators."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from bulkframe.errors import MappingError


def backticked(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(backticked(name))


def validate_column_names(names: Sequence[str], context: str) -> None:
    """Raise `MappingError` if ``names`` is empty or contains a blank or duplicate name."""
    if not names:
        raise MappingError(f"{context} needs at least one column")
    if any(not isinstance(name, str) or not name.strip() for name in names):
        raise MappingError(f"{context} has a blank column name")
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise MappingError(f"{context} repeats the column {duplicates[0]!r}")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def first_match(
    cases: Iterable[tuple[object, Column]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN that returns the label of the first matching ``(label, condition)``."""
    (label, condition), *remaining_cases = cases
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def label_at(labels: Sequence[object], index: Column) -> Column:
    """Return the label at the zero-based ``index``, or null if the index is null."""
    return F.get(F.array(*map(F.lit, labels)), index)


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches. Unlike ``$``, the anchor rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide a count by a positive divisor using exact integer arithmetic, rounding up."""
    return int_div(dividend.cast("bigint") + divisor - 1, divisor)


def total(values: Column | str) -> Column:
    """Sum ``values``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))
