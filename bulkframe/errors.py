"""Library exceptions. Messages report rules, positions and columns, but never data values."""

from __future__ import annotations


class BulkError(Exception):
    """Base class for all errors raised by the library."""


class MappingError(BulkError, ValueError):
    """A mapping, key or option is invalid. Raised before any row is read."""


class TargetError(BulkError, ValueError):
    """The requested target is not allowed. Raised before any row is read."""


class InputError(BulkError):
    """The entire input was rejected because of an invalid row."""

    def __init__(
        self,
        fault: str,
        column: str | None = None,
        position: int | None = None,
        batch: int | None = None,
    ):
        super().__init__(fault, column, position, batch)
        self.fault = fault
        self.column = column
        self.position = position
        self.batch = batch

    def __str__(self) -> str:
        column = f" in column {self.column!r}" if self.column else ""
        position = f" at position {self.position}" if self.position else ""
        batch = f", batch {self.batch}" if self.batch else ""
        return f"input refused: {self.fault}{column}{position}{batch}"


class ConversionError(BulkError):
    """An accessor or converter failed. ``cause`` is the Spark error class."""

    def __init__(self, column: str, cause: str):
        super().__init__(column, cause)
        self.column = column
        self.cause = cause

    def __str__(self) -> str:
        return f"column {self.column!r}: converter failed, caused by {self.cause}"


class ConflictError(BulkError):
    """A write conflicted with a concurrent writer. Nothing was committed; it is safe to retry."""


class VerificationError(BulkError):
    """The data written or returned does not match what was sent or requested."""


def verify_count(description: str, expected: int, actual: int) -> None:
    """Raise `VerificationError` if the expected and actual row counts differ."""
    if expected != actual:
        raise VerificationError(f"{description}: expected {expected}, counted {actual}")
