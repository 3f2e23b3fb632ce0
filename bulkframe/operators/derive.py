"""Derive a mapping from the declared schema of the items, never from their values."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from bulkframe.errors import MappingError
from bulkframe.operators.mapping import ColumnSpec, TableMapping

Path = tuple[str, ...]
NamingStrategy = Callable[[Path], str]

_WORD_BOUNDARY = re.compile("(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def snake_case(path: Path) -> str:
    """``homeAddress.zipCode`` becomes ``home_address_zip_code``."""
    return _WORD_BOUNDARY.sub("_", "_".join(path)).lower()


def prefixed_lower_case(prefix: str) -> NamingStrategy:
    """Build a naming strategy: with ``x_``, ``shipping.City`` becomes ``x_shipping_city``."""
    return lambda path: prefix + "_".join(path).lower()


@dataclass(frozen=True)
class Reference:
    """A struct that references a row of another table. Only its key is stored.

    ``joined_on`` are the fields that the foreign key references; they must be the ``primary_key``.
    ``columns`` names the foreign-key columns, one per leaf field of that key.
    """

    primary_key: tuple[str, ...] = ("id",)
    joined_on: tuple[str, ...] | None = None
    columns: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        join_keys = self.primary_key if self.joined_on is None else self.joined_on
        if not self.primary_key or set(join_keys) != set(self.primary_key):
            raise MappingError("a reference must point at a whole primary key")

    def foreign_key(
        self, path: Path, ref_type: DataType, naming: NamingStrategy
    ) -> list[ColumnSpec]:
        """Return the foreign-key columns for the reference of type ``ref_type`` at ``path``."""
        if not isinstance(ref_type, StructType) or not set(self.primary_key) <= set(
            ref_type.names
        ):
            raise MappingError(
                f"the reference {'.'.join(path)!r} does not hold its primary key"
            )
        leaves = [
            leaf
            for name in self.primary_key
            for leaf in _iter_leaf_fields((*path, name), ref_type[name].dataType)
        ]
        names = self.columns or [naming(leaf_path) for leaf_path, _ in leaves]
        if len(names) != len(leaves):
            raise MappingError(
                f"the reference {'.'.join(path)!r} needs {len(leaves)} column names"
            )
        return [
            ColumnSpec(name, dtype, source)
            for name, (source, dtype) in zip(names, leaves)
        ]


def derive_mapping(
    item_schema: StructType,
    *,
    naming: NamingStrategy = snake_case,
    references: Mapping[str, Reference] | None = None,
    omit: Collection[str] = (),
    overrides: Iterable[ColumnSpec] = (),
    id_column: str | None = None,
) -> TableMapping:
    """Map each scalar leaf of ``item_schema`` to a column, depth first in declared order.

    ``references`` and ``omit`` name fields by their dotted paths. Arrays and maps cannot be stored
    in the item's own row; they must be listed in ``omit`` to prevent silent data loss. Columns in
    ``overrides`` replace the default mapping of their source field, to apply a converter or
    a narrower type.
    """
    references = dict(references or {})
    overrides_by_path: dict[str, list[ColumnSpec]] = {}
    for column in overrides:
        overrides_by_path.setdefault(".".join(column.path), []).append(column)
    configured_paths = {*references, *omit, *overrides_by_path}

    columns: list[ColumnSpec] = []
    leaves = list(_iter_leaf_fields((), item_schema, configured_paths))
    for path, dtype in leaves:
        dotted_path = ".".join(path)
        if dotted_path in omit:
            continue
        if dotted_path in overrides_by_path:
            columns += overrides_by_path[dotted_path]
        elif dotted_path in references:
            columns += references[dotted_path].foreign_key(path, dtype, naming)
        elif isinstance(dtype, (ArrayType, MapType)):
            raise MappingError(
                f"the collection {dotted_path!r} cannot be stored; list it in omit"
            )
        else:
            columns.append(ColumnSpec(naming(path), dtype, path))
    unknown_paths = configured_paths - {".".join(path) for path, _ in leaves}
    if unknown_paths:
        raise MappingError(f"the items have no field {min(unknown_paths)!r}")
    return TableMapping(columns, id_column=id_column)


def _iter_leaf_fields(
    path: Path, dtype: DataType, stop_at: Collection[str] = ()
) -> Iterator[tuple[Path, DataType]]:
    if isinstance(dtype, StructType) and ".".join(path) not in stop_at:
        for field in dtype:
            yield from _iter_leaf_fields((*path, field.name), field.dataType, stop_at)
    else:
        yield path, dtype
