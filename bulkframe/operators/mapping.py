"""Declarative mappings between nested items and the ordered, typed columns of a flat table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from bulkframe.errors import ConversionError, MappingError
from bulkframe.functions.columns import any_of, validate_column_names, named
from bulkframe.functions.converters import Converter, SafeConverter
from bulkframe.functions.framing import join_fields
from bulkframe.functions.types import ValueType, resolve_value_type


class ColumnSpec:
    """A column definition: its exact name, declared type and source field within an item.

    ``source`` is a dotted path, a tuple of field names or an accessor that receives the whole
    item; it defaults to the field called ``name``. A null anywhere on the path yields null.
    ``convert`` maps the property to the stored value and ``restore`` maps it back; nulls bypass
    both. Unless the column is ``nullable``, items with a null value are rejected.
    """

    def __init__(
        self,
        name: str,
        data_type: ValueType | DataType,
        source: str | tuple[str, ...] | Converter | None = None,
        *,
        convert: Converter | None = None,
        restore: Converter | None = None,
        nullable: bool = True,
    ):
        self.name = name
        self.type = resolve_value_type(data_type)
        self.accessor = (
            _bind_converter_to_column(source, name) if callable(source) else None
        )
        self.path = tuple(source.split(".")) if isinstance(source, str) else (name,)
        if isinstance(source, tuple):
            self.path = source
        self.convert = _bind_converter_to_column(convert, name)
        self.restore = _bind_converter_to_column(restore, name)
        self.may_quote_values = any(
            callable(step) and not isinstance(step, SafeConverter)
            for step in (source, convert)
        )
        self.nullable = nullable

    def __repr__(self) -> str:
        return f"ColumnSpec({self.name!r}, {self.type!r})"

    def stored_value(self, item: Column) -> Column:
        """Extract this column's value from an item and convert it for storage."""
        raw_value = (
            self.accessor(item)
            if self.accessor
            else reduce(lambda c, f: c[f], self.path, item)
        )
        return _convert_if_not_null(self.convert, raw_value)

    def restored_value(self) -> Column:
        """Convert this column's stored value back to the item property."""
        return _convert_if_not_null(self.restore, named(self.name))


class TableMapping:
    """The ordered columns that a load inserts. An invalid mapping fails on construction.

    ``id_column`` names an id that items may omit (see `operators.ids`). The target fills it from
    the column's default if there is one, or else with generated integers or UUIDs.
    """

    def __init__(self, columns: Iterable[ColumnSpec], *, id_column: str | None = None):
        self.columns = tuple(columns)
        self.names = [column.name for column in self.columns]
        self.id_column = id_column
        validate_column_names(self.names, "a mapping")
        if id_column and id_column not in self.names:
            raise MappingError(f"the mapping has no column {id_column!r}")

    @classmethod
    def of(cls, **column_types: ValueType | DataType) -> TableMapping:
        """Build a mapping in which each column reads the field of the same name."""
        return cls(
            ColumnSpec(name, data_type) for name, data_type in column_types.items()
        )

    def __getitem__(self, name: str) -> ColumnSpec:
        if name not in self.names:
            raise MappingError(f"the mapping has no column {name!r}")
        return self.columns[self.names.index(name)]

    @property
    def schema(self) -> StructType:
        """The Spark schema of the mapped rows."""
        return StructType(
            [StructField(c.name, c.type.spark_type) for c in self.columns]
        )

    def only(self, *names: str) -> TableMapping:
        """Return a mapping with only the named columns, in the order given."""
        id_column = self.id_column if self.id_column in names else None
        return TableMapping((self[name] for name in names), id_column=id_column)

    def without_id(self) -> TableMapping:
        """Return the mapping for items with target-generated ids. Requires a non-id column."""
        return self.only(*(name for name in self.names if name != self.id_column))

    def values(self, df: DataFrame, item: str | None = None) -> list[Column]:
        """Return the mapped columns, read from the struct ``item`` or from the top-level columns.

        Types are checked here using only the schema. A numeric type may differ from the declared
        one, in which case the job fails if a value cannot be cast losslessly.
        """
        source = named(item) if item else F.struct("*")
        values = [column.stored_value(source) for column in self.columns]
        try:
            actual_schema = df.select(values).schema
        except AnalysisException as error:
            raise MappingError(
                "the mapping does not fit the schema of the items"
            ) from error
        return [
            column.type.canonical(
                _cast_to_declared_type(column, value, field.dataType)
            ).alias(column.name)
            for column, value, field in zip(self.columns, values, actual_schema)
        ]

    def project(
        self, df: DataFrame, item: str | None = None, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Flatten ``df`` to the columns in ``keep`` followed by the mapped columns."""
        return df.select(*map(named, keep), *self.values(df, item))

    @contextmanager
    def hiding_values(self, df: DataFrame, item: str | None = None) -> Iterator[None]:
        """Wrap an action on the mapped ``df``, re-raising converter errors as `ConversionError`.

        Spark's own errors expose the value and omit the column name. After a failure, each column
        with an accessor or converter that is not a `SafeConverter` is therefore evaluated
        separately to identify the one that failed.
        """
        try:
            yield
        except (PySparkException, Py4JJavaError):
            for name in (
                column.name for column in self.columns if column.may_quote_values
            ):
                if cause := _get_error_class(self.only(name).project(df, item)):
                    raise ConversionError(name, cause) from None
            raise

    def misfits(self) -> dict[str, Column]:
        """Map column names to predicates that flag values invalid for the declared type."""
        checks = {
            column.name: column.type.admits(named(column.name))
            for column in self.columns
        }
        return {
            name: ~is_valid for name, is_valid in checks.items() if is_valid is not None
        }

    def record(self) -> Column:
        """Encode a flat row as a COPY CSV record without the LF. A type mismatch fails the job."""
        record = join_fields(
            column.type.field(named(column.name)) for column in self.columns
        )
        for name, is_invalid in reversed(self.misfits().items()):
            record = F.when(is_invalid, _type_mismatch_error(name)).otherwise(record)
        return record

    def restored(self) -> list[Column]:
        """Rebuild an item's nested properties from a flat row.

        An embedded value or a reference is null if and only if all of its columns are null.
        """
        return _nest_columns(self.columns, 0)


def _bind_converter_to_column(
    converter: Converter | None, name: str
) -> Converter | None:
    return (
        partial(converter, column=name)
        if isinstance(converter, SafeConverter)
        else converter
    )


def _get_error_class(df: DataFrame) -> str | None:
    """Evaluate ``df`` and return the error class if it fails, or None if it succeeds."""
    try:
        df.write.format("noop").mode("overwrite").save()
    except PySparkException as error:
        return error.getCondition() or type(error).__name__
    except Py4JJavaError as error:
        return error.java_exception.getClass().getSimpleName()
    return None


def _convert_if_not_null(converter: Converter | None, value: Column) -> Column:
    return F.when(value.isNotNull(), converter(value)) if converter else value


def _type_mismatch_error(name: str) -> Column:
    return F.raise_error(f"a value of column {name!r} does not fit its declared type")


def _cast_to_declared_type(
    column: ColumnSpec, value: Column, actual_type: DataType
) -> Column:
    declared_type = column.type.spark_type
    if actual_type.simpleString() == declared_type.simpleString():
        return value
    if isinstance(actual_type, NumericType) and isinstance(declared_type, NumericType):
        cast = value.try_cast(declared_type)
        return F.when(cast.eqNullSafe(value), cast).otherwise(
            _type_mismatch_error(column.name)
        )
    both_strings = isinstance(actual_type, StringType) and isinstance(
        declared_type, StringType
    )
    if both_strings or isinstance(actual_type, NullType):
        return value.cast(declared_type)
    raise MappingError(
        f"column {column.name!r} is declared {declared_type.simpleString()}"
        f" but gets {actual_type.simpleString()}"
    )


def _nest_columns(columns: Sequence[ColumnSpec], depth: int) -> list[Column]:
    by_property: dict[str, list[ColumnSpec]] = {}
    for column in columns:
        by_property.setdefault(column.path[depth], []).append(column)
    properties = []
    for name, members in by_property.items():
        leaf_columns = [column for column in members if len(column.path) == depth + 1]
        if leaf_columns:
            reversible = (
                column
                for column in leaf_columns
                if column.restore or not column.convert
            )
            value = next(reversible, leaf_columns[0]).restored_value()
        else:
            has_value = any_of(named(column.name).isNotNull() for column in members)
            value = F.when(has_value, F.struct(*_nest_columns(members, depth + 1)))
        properties.append(value.alias(name))
    return properties
