"""Named queries over the raw tables: ``query(spark, data_dir, ...) -> DataFrame``.

Queries that write tables accept ``out_dir``, which defaults to a scratch directory. Each ``*_sql``
module reimplements the matching PySpark module's queries in DuckDB SQL, and tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = "traffic targets texts judging models verdicts audits ledger steps".split()


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions from all modules in ``AREAS``, keyed by name."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
