"""Look up predefined queries and their DuckDB statements by name."""

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame

AREAS = (
    "environment",
    "availability",
    "uptime",
    "spectra",
    "ingest",
    "loading",
    "streams",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    modules = (import_module(f"{__package__}.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def _load_sql_templates() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for area in AREAS
        for file in files(f"{__package__}.{area}").iterdir()
        if file.name.endswith(".sql")
    }


def expand_sql_references(statement: str) -> str:
    """Recursively replace each `$name` placeholder with the contents of `name.sql` as a subquery."""
    template = Template(statement)
    return template.safe_substitute(
        {
            name: f"(\n{expand_sql_references(_load_sql_templates()[name])})"
            for name in template.get_identifiers()
        }
    )


def duckdb_statements() -> dict[str, str]:
    return {
        name: expand_sql_references(_load_sql_templates()[name])
        for name in all_queries()
        if name in _load_sql_templates()
    }
