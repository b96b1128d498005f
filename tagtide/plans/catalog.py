"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagtide.plans import (
    archive,
    audiences,
    boards,
    estimates,
    graph,
    live,
    models,
    monitoring,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        boards,
        live,
        archive,
        trends,
        audiences,
        monitoring,
        graph,
        estimates,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and not name.startswith("_")
}


def sql_of(name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
