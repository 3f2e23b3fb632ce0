"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from bulkframe.plans import (
    audits,
    bench_reports,
    bench_runs,
    copy_csv,
    encodings,
    imports,
    lookups,
    maintenance,
    mappings,
    monitoring,
    writers,
)
from bulkframe.streaming import jobs as streams

MODULES = (
    imports,
    writers,
    maintenance,
    lookups,
    audits,
    mappings,
    encodings,
    copy_csv,
    streams,
    monitoring,
    bench_runs,
    bench_reports,
)


def discover_jobs(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }
