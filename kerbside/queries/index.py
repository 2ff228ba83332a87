"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbside.queries import (
    dashboard,
    estimates,
    feed,
    naming,
    network,
    stores,
    streams,
    trends,
    vehicles,
)

QUERY_MODULES = (
    feed,
    stores,
    dashboard,
    naming,
    trends,
    vehicles,
    network,
    estimates,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public DataFrame-returning functions, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(member).return_annotation is DataFrame
    }
