r"""Serialization and parsing for the COPY CSV dialect.

Records are comma-delimited and LF-terminated. A field is either enclosed in double quotes, with
embedded quotes doubled, or contains no quotes, commas, CR or LF. Only an unquoted ``\N`` is null.

Spark's CSV reader and writer cannot distinguish null, the empty string and a literal ``\N``, so the
dialect is implemented with string functions. All regex quantifiers below are possessive: matching
never backtracks, runs in linear time and cannot overflow the stack on long values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bulkframe.functions.columns import any_of, matches

# Reserved markers and quoting rules.
NULL_MARKER = "\\N"
END_OF_DATA = "\\."
QUOTED_IF_EQUAL = ("", END_OF_DATA)
QUOTED_IF_CONTAINED = (NULL_MARKER, ",", '"', "\r", "\n")

_QUOTED_FIELD_PATTERN = r'(?:"[^"]*+")++'
_WELL_FORMED_PATTERN = rf'(?:(?>{_QUOTED_FIELD_PATTERN}|[^",\r\n]*+)[,\n])*+'
_NEXT_RECORD_PATTERN = r'\G((?:[^"\n]++|"[^"]*+")*+)\n'
_NEXT_FIELD_PATTERN = rf"\G({_QUOTED_FIELD_PATTERN}|[^,]*+),"


def frame_text(text: Column) -> Column:
    """Format arbitrary text as a CSV field, quoting it only when necessary."""
    needs_quotes = text.isin(*QUOTED_IF_EQUAL) | any_of(
        map(text.contains, QUOTED_IF_CONTAINED)
    )
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(needs_quotes, quoted).otherwise(frame_plain(text))


def frame_plain(text: Column) -> Column:
    """Format text that never needs quoting, such as a number or a date, as a CSV field."""
    return F.coalesce(text, F.lit(NULL_MARKER))


def join_fields(fields: Iterable[Column]) -> Column:
    """Join formatted fields into a record, without the trailing LF."""
    return F.concat_ws(",", *fields)


def is_well_formed(content: Column) -> Column:
    """Check that file content has no unclosed quote, misplaced quote or unquoted CR."""
    return matches(_ensure_trailing_newline(content), _WELL_FORMED_PATTERN)


def split_records(content: Column) -> Column:
    """Split a well-formed file into records, dropping LF terminators. The final LF is optional."""
    return F.regexp_extract_all(
        _ensure_trailing_newline(content), F.lit(_NEXT_RECORD_PATTERN), 1
    )


def split_fields(record: Column) -> Column:
    """Parse a well-formed record into an array of nullable strings."""
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_NEXT_FIELD_PATTERN), 1
    )
    fields = F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))
    return F.transform(fields, _parse_field)


def quote_count(text: Column) -> Column:
    """Count the double quotes in ``text``. An odd count opens or closes a quoted field."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))


def _ensure_trailing_newline(content: Column) -> Column:
    is_terminated = (content == "") | content.endswith("\n")
    return F.when(is_terminated, content).otherwise(F.concat(content, F.lit("\n")))


def _parse_field(field: Column) -> Column:
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).when(field != NULL_MARKER, field)
