"""Registry of named queries and their reference SQL, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratioquant.queries import (
    diagnostics,
    estimates,
    exports,
    identifications,
    instruments,
    quantification,
    spectra,
    steps,
    streams,
    studies,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    exports,
    quantification,
    diagnostics,
    spectra,
    estimates,
    studies,
    identifications,
    instruments,
    streams,
    steps,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in a query module, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
