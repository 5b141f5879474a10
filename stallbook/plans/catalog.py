"""Registry of named queries, and the reference SQL that defines the expected results for most of them."""

import inspect
from collections.abc import Callable
from importlib import resources
from string import Template

from pyspark.sql import DataFrame

from stallbook.plans import (
    changes,
    customers,
    estimates,
    listings,
    models,
    orders,
    purchases,
    quality,
    sellers,
    snapshots,
    streams,
)

QUERY_MODULES = (
    sellers,
    purchases,
    snapshots,
    listings,
    orders,
    customers,
    changes,
    quality,
    streams,
    estimates,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's reference DuckDB SQL over views of the raw tables, or None if it has no SQL equivalent.

    Reference SQL favours readability over performance; the tests compare the Spark results against it.
    A ``${other}`` placeholder expands to the contents of ``other.sql``.
    """
    sql_file = resources.files("stallbook.plans") / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    template = Template(sql_file.read_text(encoding="utf-8"))
    return template.safe_substitute(
        {
            dependency: get_reference_sql(dependency)
            for dependency in template.get_identifiers()
        }
    )
