"""Bulk loads and bulk key lookups on Apache Spark."""

from bulkframe.errors import (
    BulkError,
    ConflictError,
    ConversionError,
    InputError,
    MappingError,
    TargetError,
    VerificationError,
)
from bulkframe.functions import types
from bulkframe.functions.converters import guarded, python_converter
from bulkframe.operators.constraints import ForeignKey, Unique, check, not_null
from bulkframe.operators.derive import Reference, derive_mapping
from bulkframe.operators.feed import Feed
from bulkframe.operators.loads import WriteResult, insert_loads
from bulkframe.operators.lookup import Lookups
from bulkframe.operators.mapping import ColumnSpec, TableMapping
from bulkframe.operators.metrics import OperationLog
from bulkframe.operators.routing import TableName
from bulkframe.repository import BulkRepository, find_by_keys
from bulkframe.sources.copy_files import read_copy_csv, write_copy_csv
from bulkframe.sources.postgres import connect_to, copy_into
from bulkframe.sources.target_table import TargetTable
from bulkframe.sources.workspace import Workspace
from bulkframe.streaming.units import catch_up, start_units

__all__ = [
    "BulkError",
    "BulkRepository",
    "ColumnSpec",
    "ConflictError",
    "ConversionError",
    "Feed",
    "ForeignKey",
    "InputError",
    "Lookups",
    "MappingError",
    "OperationLog",
    "Reference",
    "TableMapping",
    "TableName",
    "TargetError",
    "TargetTable",
    "Unique",
    "VerificationError",
    "Workspace",
    "WriteResult",
    "catch_up",
    "check",
    "connect_to",
    "copy_into",
    "derive_mapping",
    "find_by_keys",
    "guarded",
    "insert_loads",
    "not_null",
    "python_converter",
    "read_copy_csv",
    "start_units",
    "types",
    "write_copy_csv",
]
