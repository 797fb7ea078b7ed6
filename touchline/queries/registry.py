"""Registry of queries by name, used by the CLI and the tests."""

from collections.abc import Callable
from inspect import getmodule, isfunction
from types import ModuleType

from pyspark.sql import DataFrame

from touchline.queries import (
    audit,
    calls,
    features,
    form,
    ingest,
    models,
    names,
    pages,
    streams,
)


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if isfunction(function)
        and getmodule(function) is module
        and not name.startswith("_")
    }


QUERIES = discover_queries(
    pages, ingest, audit, names, form, features, models, calls, streams
)


def get_reference_sql(name: str) -> str | None:
    """Return a query's reference DuckDB SQL, or None if it has no SQL equivalent."""
    return getattr(getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
