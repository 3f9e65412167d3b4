"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from wickline.plans import (
    bars,
    dashboard,
    estimates,
    forecasts,
    history,
    indicators,
    ingest,
    jobs,
    merges,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    ingest,
    merges,
    history,
    indicators,
    quality,
    bars,
    dashboard,
    estimates,
    forecasts,
    jobs,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_of(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or ``None`` if it has no exact equivalent."""
    module_name = f"{query.__module__}_sql"
    if find_spec(module_name) is None:
        return None
    return getattr(import_module(module_name), query.__name__.upper(), None)
