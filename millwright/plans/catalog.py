"""Discovery of named queries and their SQL statements."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from millwright.plans import (
    assistant,
    condition,
    dataset,
    features,
    metadata,
    models,
    production,
    quality,
    readings,
    reliability,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    metadata,
    readings,
    dataset,
    features,
    models,
    reports,
    quality,
    condition,
    reliability,
    production,
    assistant,
    streams,
)
SQL_FOLDER = files("millwright.plans") / "sql"


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Every public function defined in a topic module is a query."""
    return {
        name: function
        for module in TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has an equivalent SQL file."""
    return (SQL_FOLDER / f"{name}.sql").is_file()


def sql_statement(name: str) -> str:
    """Return the query as one DuckDB statement over the input table views, inlining `$name` file references."""
    template = (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$(\w+)", lambda match: f"(\n{sql_statement(match[1])})", template)
