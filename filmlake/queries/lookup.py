"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from filmlake.queries import (
    analysis,
    crawling,
    loading,
    merging,
    questions,
    searching,
    steps,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    crawling,
    loading,
    merging,
    questions,
    searching,
    analysis,
    upkeep,
    steps,
)


def discover_queries(modules: Iterable[ModuleType] = QUERY_MODULES) -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
