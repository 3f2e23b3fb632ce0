"""Logical column types and the text encoding used to load each one.

A logical type is more specific than its Spark type: UUIDs, enums and 45-digit integers are all
Spark strings, and a time of day in nanoseconds is a long. The declared type alone determines the
encoding; nothing is inferred from the data.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimeType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from bulkframe.errors import MappingError
from bulkframe.functions import temporal
from bulkframe.functions.columns import first_match, matches, label_at
from bulkframe.functions.framing import frame_plain, frame_text

UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


class ValueType:
    """Base scalar type. By default, encodes by casting and decodes text matching ``pattern``."""

    spark_type: DataType
    pattern: str
    may_need_quotes = False
    decode_problem = "bad_format"

    def admits(self, value: Column) -> Column | None:
        """Return a validity predicate for a ``spark_type`` value, or None if all are valid."""
        return None

    def canonical(self, value: Column) -> Column:
        """Normalize a value to the canonical form used for storage and comparison."""
        return value

    def encode(self, value: Column) -> Column:
        """Encode a value as text. Null and invalid values become null."""
        is_valid = self.admits(value)
        return (
            self._text(value)
            if is_valid is None
            else F.when(is_valid, self._text(value))
        )

    def decode(self, text: Column) -> Column:
        """Parse ``text`` into a value. Null and invalid text become null."""
        return F.when(matches(text, self.pattern), self._value(text))

    def field(self, value: Column) -> Column:
        """Encode a value as a COPY CSV field."""
        return (frame_text if self.may_need_quotes else frame_plain)(self.encode(value))

    def _text(self, value: Column) -> Column:
        # Unlike cast, try_cast avoids scientific notation for decimals regardless of ANSI mode.
        return value.try_cast("string")

    def _value(self, text: Column) -> Column:
        return text.try_cast(self.spark_type)


class _StringBackedType(ValueType):
    """Base class for string types whose valid values are encoded and decoded unchanged."""

    spark_type = StringType()
    may_need_quotes = True

    def decode(self, text: Column) -> Column:
        return self.encode(text)

    def _text(self, value: Column) -> Column:
        return value


@dataclass(frozen=True)
class Text(_StringBackedType):
    """A string, optionally limited to ``max_length`` code points."""

    max_length: int | None = None
    decode_problem = "too_long"

    def admits(self, value: Column) -> Column | None:
        return None if self.max_length is None else F.length(value) <= self.max_length


@dataclass(frozen=True)
class Character(_StringBackedType):
    """A string of exactly one code point."""

    def admits(self, value: Column) -> Column:
        return F.length(value) == 1


@dataclass(frozen=True)
class Enum(_StringBackedType):
    """An enumeration of declared names, stored by name, ordinal or custom code."""

    names: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.names or len(set(self.names)) != len(self.names):
            raise MappingError("an enum needs at least one name, and none twice")

    def admits(self, value: Column) -> Column:
        return value.isin(*self.names)

    def to_ordinal(self, name: Column) -> Column:
        """Map a name to its zero-based ordinal, or null if the name is undeclared."""
        return self.to_code(
            name, {member: ordinal for ordinal, member in enumerate(self.names)}
        )

    def from_ordinal(self, ordinal: Column) -> Column:
        """Map a zero-based ordinal to its name."""
        return label_at(self.names, ordinal)

    def to_code(self, name: Column, codes: Mapping[str, object]) -> Column:
        """Map a name to its custom code, or null if the name is undeclared."""
        self._check_codes(codes)
        return first_match((codes[member], name == member) for member in self.names)

    def from_code(self, code: Column, codes: Mapping[str, object]) -> Column:
        """Map a custom code to the first declared name that uses it."""
        self._check_codes(codes)
        return first_match((member, code == codes[member]) for member in self.names)

    def _check_codes(self, codes: Mapping[str, object]) -> None:
        if set(codes) != set(self.names):
            raise MappingError("an enum needs exactly one code for each declared name")


@dataclass(frozen=True)
class Integer(ValueType):
    """A fixed-width integer."""

    spark_type: DataType
    pattern = "[+-]?[0-9]+"


@dataclass(frozen=True)
class BigInteger(ValueType):
    """An arbitrary-precision integer, stored as a string to avoid Spark's 38-digit limit."""

    spark_type = StringType()
    pattern = "[+-]?[0-9]+"

    def admits(self, value: Column) -> Column:
        return matches(value, self.pattern)

    def canonical(self, value: Column) -> Column:
        return F.coalesce(self.encode(value), value.cast("string"))

    def _text(self, value: Column) -> Column:
        digits = F.ltrim(value, F.lit("+-0"))
        sign = F.when(value.startswith("-"), "-").otherwise("")
        return F.when(digits == "", "0").otherwise(F.concat(sign, digits))

    def _value(self, text: Column) -> Column:
        return self._text(text)


@dataclass(frozen=True)
class Numeric(ValueType):
    """An exact decimal, encoded in fixed-point notation with exactly ``scale`` decimal places."""

    precision: int
    scale: int = 0

    def __post_init__(self) -> None:
        if not (1 <= self.precision <= 38 and 0 <= self.scale <= self.precision):
            raise MappingError(
                f"unsupported type decimal({self.precision},{self.scale})"
            )

    @property
    def spark_type(self) -> DataType:
        return DecimalType(self.precision, self.scale)

    @property
    def pattern(self) -> str:
        fraction = rf"\.[0-9]{{{self.scale}}}" if self.scale else ""
        return rf"-?[0-9]{{1,{max(self.precision - self.scale, 1)}}}{fraction}"


@dataclass(frozen=True)
class Floating(ValueType):
    """A binary floating-point number, including NaN, both infinities and negative zero."""

    spark_type: DataType
    pattern = r"NaN|-?(?:Infinity|[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"


@dataclass(frozen=True)
class Boolean(ValueType):
    """A boolean, encoded as ``true`` or ``false``."""

    spark_type = BooleanType()
    pattern = "true|false"


@dataclass(frozen=True)
class Uuid(ValueType):
    """A hyphenated UUID. Values are valid in either case, but stored and encoded in lowercase."""

    spark_type = StringType()
    pattern = UUID_PATTERN

    def admits(self, value: Column) -> Column:
        return matches(value, f"(?i){UUID_PATTERN}")

    def canonical(self, value: Column) -> Column:
        return F.lower(value)

    def _text(self, value: Column) -> Column:
        return F.lower(value)


@dataclass(frozen=True)
class Bytes(ValueType):
    r"""A byte string, encoded as ``\x`` followed by lowercase hex digits."""

    spark_type = BinaryType()
    pattern = r"\\x(?:[0-9a-fA-F]{2})*+"

    def _text(self, value: Column) -> Column:
        return F.concat(F.lit("\\x"), F.lower(F.hex(value)))

    def _value(self, text: Column) -> Column:
        return F.unhex(F.ltrim(text, F.lit("\\x")))


@dataclass(frozen=True)
class _DateBasedType(ValueType):
    """Base class for types encoded with a leading year. ``years`` is the regex used to parse it."""

    years: str = temporal.ANY_YEAR
    after_year = ""

    @property
    def pattern(self) -> str:
        return self.years + self.after_year


class Date(_DateBasedType):
    """A calendar date."""

    spark_type = DateType()
    after_year = temporal.MONTH_AND_DAY


@dataclass(frozen=True)
class TimeOfDay(ValueType):
    """A time of day, stored as nanoseconds since midnight."""

    spark_type = LongType()

    def admits(self, value: Column) -> Column:
        return value.between(0, temporal.NANOS_PER_DAY - 1)

    def decode(self, text: Column) -> Column:
        return temporal.parse_time(text)

    def _text(self, value: Column) -> Column:
        return temporal.format_time(value)


@dataclass(frozen=True)
class SparkTime(ValueType):
    """A time of day in Spark's own type, which ``spark.sql.timeType.enabled`` turns on."""

    spark_type: DataType
    pattern = temporal.TIME_PATTERN


class LocalTimestamp(_DateBasedType):
    """A timestamp without time zone."""

    spark_type = TimestampNTZType()
    after_year = temporal.MONTH_TO_MICROSECOND

    def _text(self, value: Column) -> Column:
        return temporal.format_local_timestamp(value)


class Instant(_DateBasedType):
    """A point in time, encoded in UTC."""

    spark_type = TimestampType()
    after_year = temporal.MONTH_TO_MICROSECOND + "Z"

    def _text(self, value: Column) -> Column:
        return temporal.format_instant(value)


@dataclass(frozen=True)
class UtcOffset(ValueType):
    """A UTC offset of at most 18 hours, stored in seconds."""

    spark_type = IntegerType()

    def admits(self, value: Column) -> Column:
        return value.between(-temporal.MAX_OFFSET_SECONDS, temporal.MAX_OFFSET_SECONDS)

    def decode(self, text: Column) -> Column:
        prefix, seconds = temporal.split_offset(text)
        return F.when((prefix == "") & self.admits(seconds), seconds)

    def _text(self, value: Column) -> Column:
        return temporal.format_offset(value)


@dataclass(frozen=True)
class WithOffset(ValueType):
    """A local time or timestamp with a UTC offset, stored as ``struct<clock, offset_seconds>``."""

    clock: ValueType

    @property
    def spark_type(self) -> DataType:
        return (
            StructType()
            .add("clock", self.clock.spark_type)
            .add("offset_seconds", "integer")
        )

    @staticmethod
    def of(clock: Column, offset_seconds: Column) -> Column:
        """Build the struct from its fields, or return null if either is null."""
        struct_col = F.struct(
            clock.alias("clock"), offset_seconds.alias("offset_seconds")
        )
        return F.when(clock.isNotNull() & offset_seconds.isNotNull(), struct_col)

    def admits(self, value: Column) -> Column:
        return F.when(value.isNotNull(), self.encode(value).isNotNull())

    def encode(self, value: Column) -> Column:
        return self.encode_parts(value["clock"], value["offset_seconds"])

    def encode_parts(self, clock: Column, offset_seconds: Column) -> Column:
        """Encode a local time or timestamp and its UTC offset from two separate columns."""
        return F.concat(self.clock.encode(clock), UTC_OFFSET.encode(offset_seconds))

    def decode(self, text: Column) -> Column:
        clock_text, seconds = temporal.split_offset(text)
        return self.of(
            self.clock.decode(clock_text), F.when(UTC_OFFSET.admits(seconds), seconds)
        )


TEXT = Text()
CHARACTER = Character()
TINYINT = Integer(ByteType())
SMALLINT = Integer(ShortType())
INT = Integer(IntegerType())
BIGINT = Integer(LongType())
BIG_INTEGER = BigInteger()
FLOAT = Floating(FloatType())
DOUBLE = Floating(DoubleType())
BOOLEAN = Boolean()
UUID = Uuid()
BYTES = Bytes()
DATE = Date()
TIME = TimeOfDay()
LOCAL_TIMESTAMP = LocalTimestamp()
INSTANT = Instant()
UTC_OFFSET = UtcOffset()
OFFSET_TIME = WithOffset(TIME)
OFFSET_TIMESTAMP = WithOffset(LOCAL_TIMESTAMP)

_BY_SPARK_TYPE = {
    type(value_type.spark_type): value_type
    for value_type in (
        *(TEXT, BOOLEAN, BYTES),
        *(TINYINT, SMALLINT, INT, BIGINT, FLOAT, DOUBLE),
        *(DATE, LOCAL_TIMESTAMP, INSTANT),
    )
}


def resolve_value_type(declared_type: ValueType | DataType) -> ValueType:
    """Resolve a declared type to a `ValueType`. Rejects arrays, maps, structs and unknown types."""
    if isinstance(declared_type, ValueType):
        return declared_type
    if isinstance(declared_type, DecimalType):
        return Numeric(declared_type.precision, declared_type.scale)
    if isinstance(declared_type, TimeType):
        return SparkTime(declared_type)
    if isinstance(declared_type, VarcharType):
        return Text(declared_type.length)
    if type(declared_type) not in _BY_SPARK_TYPE:
        raise MappingError(f"unsupported type {declared_type!r}")
    return _BY_SPARK_TYPE[type(declared_type)]
