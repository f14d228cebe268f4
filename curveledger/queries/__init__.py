"""Built-in queries. Each takes a SparkSession and the directory of the input tables, and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To write tables to a custom location, call
the function in ``jobs``, ``streaming`` or ``models`` that the query wraps.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name. A query is any public function defined in one of this package's modules."""
    module_names = [
        f"{__name__}.{info.name}"
        for info in pkgutil.iter_modules(__path__)
        if not info.ispkg
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
