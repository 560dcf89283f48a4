"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyshed.queries import (
    books,
    cars,
    change_log,
    inspection,
    loads,
    models,
    products,
    sales,
    songs,
    storage,
    streams,
    whole_jobs,
)

QUERY_MODULES = (
    whole_jobs,
    loads,
    inspection,
    books,
    sales,
    songs,
    products,
    change_log,
    cars,
    storage,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
