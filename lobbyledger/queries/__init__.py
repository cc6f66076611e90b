"""Named queries over a data folder, using the default study.

Each query takes ``(spark, data_dir)`` and returns a flat table with dollar amounts as doubles.
Queries that also write files take an ``out_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. Queries that can be expressed in SQL have a DuckDB ``<NAME>_SQL``
statement as an independent reference implementation, and the tests compare the two.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = [
    "acquisition",
    "ingestion",
    "quality",
    "spend",
    "topics",
    "issues",
    "agencies",
    "registrants",
    "reports",
    "streams",
    "network",
    "estimates",
    "models",
]


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    queries = {}
    for area in AREAS:
        module = import_module(f"{__name__}.{area}")
        for name, value in vars(module).items():
            is_module_function = (
                inspect.isfunction(value) and value.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = value
    return queries
