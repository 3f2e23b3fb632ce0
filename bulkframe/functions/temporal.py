"""ISO 8601 date and time formatting and parsing, independent of session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bulkframe.functions.columns import int_div, matches

NANOS_PER_SECOND = 1_000_000_000
NANOS_PER_DAY = 86_400 * NANOS_PER_SECOND
MICROS_PER_HOUR = 3_600_000_000
MAX_OFFSET_SECONDS = 18 * 3600

ANY_YEAR = r"(?:[0-9]{4}|[+-][0-9]{4,7})"
FOUR_DIGIT_YEAR = r"(?!0000)[0-9]{4}"
MONTH_AND_DAY = r"-[0-9]{2}-[0-9]{2}"
CLOCK_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
TIME_PATTERN = CLOCK_PATTERN + r"(?:\.[0-9]{1,9})?"
MONTH_TO_MICROSECOND = MONTH_AND_DAY + "T" + CLOCK_PATTERN + r"(?:\.[0-9]{1,6})?"
OFFSET_PATTERN = r"Z|[+-][0-9]{2}:[0-5][0-9](?::[0-5][0-9])?"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def format_time(nanos: Column) -> Column:
    """Format nanoseconds since midnight as ``HH:mm:ss[.fraction]``, without trailing zeros."""
    digits = F.lpad((nanos % NANOS_PER_SECOND).cast("string"), 9, "0")
    fraction = F.rtrim(F.concat(F.lit("."), digits), F.lit(".0"))
    return F.concat(_format_clock(int_div(nanos, NANOS_PER_SECOND)), fraction)


def parse_time(text: Column) -> Column:
    """Parse `format_time` output into nanoseconds since midnight, or null if invalid."""
    fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 9, "0").try_cast(
        "bigint"
    )
    seconds = _parse_clock_seconds(F.substring_index(text, ".", 1))
    return F.when(matches(text, TIME_PATTERN), seconds * NANOS_PER_SECOND + fraction)


def format_offset(seconds: Column) -> Column:
    """Format a UTC offset as ``Z`` or a signed ``HH:mm``, appending ``:ss`` only if nonzero."""
    hms = _format_clock(F.abs(seconds.cast("bigint")))
    trimmed = F.when(seconds % 60 == 0, F.substring_index(hms, ":", 2)).otherwise(hms)
    sign = F.when(seconds < 0, "-").otherwise("+")
    return F.when(seconds == 0, "Z").otherwise(F.concat(sign, trimmed))


def split_offset(text: Column) -> tuple[Column, Column]:
    """Return the text before a trailing UTC offset, and the offset in seconds (null if absent)."""
    pattern = rf"\A(.*?)({OFFSET_PATTERN})\z"
    offset = F.regexp_extract(text, pattern, 2)
    abs_seconds = _parse_clock_seconds(F.ltrim(offset, F.lit("+-")))
    seconds = (
        F.when(offset == "Z", 0)
        .when(offset.startswith("+"), abs_seconds)
        .when(offset.startswith("-"), -abs_seconds)
    )
    return F.regexp_extract(text, pattern, 1), seconds.cast("int")


def format_local_timestamp(timestamp: Column) -> Column:
    """Format a timestamp without time zone as ISO 8601, with no trailing fractional zeros."""
    return F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))


def format_instant(instant: Column) -> Column:
    """Format an instant in UTC with a ``Z`` suffix, using 0, 3 or 6 fractional digits as needed."""
    micros = F.unix_micros(instant)
    fraction = F.pmod(micros, F.lit(1_000_000))
    truncated_ts = F.timestamp_add("MICROSECOND", micros - fraction, F.expr(_EPOCH))
    digits = F.when(fraction % 1000 != 0, F.lpad(fraction.cast("string"), 6, "0")).when(
        fraction != 0, F.lpad(int_div(fraction, 1000).cast("string"), 3, "0")
    )
    suffix = F.coalesce(F.concat(F.lit("."), digits, F.lit("Z")), F.lit("Z"))
    return F.concat(format_local_timestamp(truncated_ts), suffix)


def truncate_to_utc_hour(instant: Column) -> Column:
    """Truncate ``instant`` to the start of its UTC hour."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def _format_clock(total_seconds: Column) -> Column:
    hours, minutes, seconds = (
        F.lpad(n.cast("string"), 2, "0")
        for n in (
            int_div(total_seconds, 3600),
            int_div(total_seconds, 60) % 60,
            total_seconds % 60,
        )
    )
    return F.concat(hours, F.lit(":"), minutes, F.lit(":"), seconds)


def _parse_clock_seconds(text: Column) -> Column:
    hours, minutes, seconds = (
        F.split_part(text, F.lit(":"), F.lit(index)).try_cast("tinyint").cast("bigint")
        for index in (1, 2, 3)
    )
    return hours * 3600 + minutes * 60 + F.coalesce(seconds, F.lit(0))
