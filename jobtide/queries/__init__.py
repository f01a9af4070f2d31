"""Predefined queries that run the library's jobs against a data directory.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. It
reads full input tables, uses the dates in ``period``, and writes any output to a new folder
under ``spark.checkpoint.dir``. To use other inputs, outputs or parameters, call the underlying
function directly.

The ``sql`` folder holds DuckDB reference implementations of most queries, used by the tests.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        if not module_info.ispkg:
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            queries.update(
                (name, function)
                for name, function in functions
                if function.__module__ == module_info.name and not name.startswith("_")
            )
    return queries
