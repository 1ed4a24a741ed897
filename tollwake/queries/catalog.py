"""Query discovery for the CLI and the tests."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tollwake import queries

Query = Callable[[SparkSession, str], DataFrame]

_SUPPORT_MODULES = ("catalog", "shared")


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    module_names = (module.name for module in pkgutil.iter_modules(queries.__path__))
    modules = [
        import_module(f"{queries.__name__}.{name}")
        for name in module_names
        if name not in _SUPPORT_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_of(query: Query) -> str | None:
    """Return a query's reference SQL from its ``<QUERY_NAME>_SQL`` constant, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
