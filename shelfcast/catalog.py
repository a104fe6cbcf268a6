"""Query registry. Each query takes a SparkSession and a table directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QueryFunction = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "operators",
    "quality",
    "forecasting",
    "inventory",
    "insights",
    "streaming",
)


def discover_queries() -> dict[str, QueryFunction]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"shelfcast.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
