"""Registry of the ready-to-run queries, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from placeloom.queries import (
    archive,
    extraction,
    figures,
    graph_quality,
    graph_steps,
    history,
    loading,
    lookups,
    places,
    publishing,
    responses,
    streams,
)

_QUERY_MODULES = (
    extraction,
    loading,
    responses,
    publishing,
    graph_steps,
    graph_quality,
    places,
    figures,
    archive,
    history,
    lookups,
    streams,
)


class Query(NamedTuple):
    """A query function, its description, and the equivalent DuckDB SQL if there is any."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Discover the public functions in the query modules that take ``spark`` and ``data_dir``."""
    return {
        name: Query(
            function, inspect.getdoc(function), vars(module).get(f"{name.upper()}_SQL")
        )
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
