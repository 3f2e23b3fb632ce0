"""Accessors and converters whose errors report the column and cause without leaking the value."""

from __future__ import annotations

import traceback
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from bulkframe.functions.types import ValueType, resolve_value_type

Converter = Callable[[Column], Column]


@dataclass(frozen=True)
class SafeConverter:
    """A converter that receives its column name from a `ColumnSpec` for use in error messages."""

    convert: Callable[[Column, str], Column]

    def __call__(self, value: Column, column: str | None = None) -> Column:
        return self.convert(value, f"column {column!r}: " if column else "")


def guarded(try_convert: Converter, cause: str) -> SafeConverter:
    """Build a converter from an expression that returns null on failure, such as ``try_cast``.

    If a non-null value converts to null, the job fails and reports the column and ``cause``.
    Spark's built-in errors, such as those from a plain ``cast``, would leak the value.
    """

    def convert(value: Column, error_prefix: str) -> Column:
        error_expr = F.raise_error(f"{error_prefix}converter failed, caused by {cause}")
        return F.when(value.isNotNull(), F.coalesce(try_convert(value), error_expr))

    return SafeConverter(convert)


def python_converter(
    func: Callable[[object], object], return_type: ValueType | DataType
) -> SafeConverter:
    """Apply ``func`` to each non-null value in an Arrow UDF. Structs are passed as dicts.

    Any exception fails the job. The error includes the original exception type and traceback but
    omits its message, which can leak the value, as it does for ``int("x")``.
    """
    spark_type = resolve_value_type(return_type).spark_type
    arrow_type = to_arrow_type(spark_type)
    func_name = getattr(func, "__name__", type(func).__name__)

    def convert(value: Column, error_prefix: str) -> Column:
        def convert_batch(values: pa.Array) -> pa.Array:
            try:
                results = [
                    None if item is None else func(item) for item in values.to_pylist()
                ]
                return pa.array(results, arrow_type)
            except Exception as error:
                stack_trace = "".join(traceback.format_tb(error.__traceback__))
                cause = f"{type(error).__name__} at\n{stack_trace}"
            raise RuntimeError(
                f"{error_prefix}converter {func_name} failed, caused by {cause}"
            )

        return F.arrow_udf(convert_batch, spark_type)(value)

    return SafeConverter(convert)
