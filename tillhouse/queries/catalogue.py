"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    customers,
    dashboard,
    models,
    quality,
    sales,
    star,
    streams,
    updates,
    warehouse,
)

MODULES = (
    warehouse,
    star,
    dashboard,
    quality,
    updates,
    customers,
    sales,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query_fn
        for module in MODULES
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }
