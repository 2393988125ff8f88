"""Catalog of built-in queries and their SQL definitions."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

AREAS = (
    "cleaning",
    "web",
    "reports",
    "attribution",
    "identity",
    "conversions",
    "analysis",
    "streams",
    "estimates",
)

_PACKAGE = "tilltrace.queries"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in query functions, keyed by name."""
    modules = (import_module(f"{_PACKAGE}.{area}") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Map each query name to a self-contained SQL statement over the raw tables."""
    root = resources.files(_PACKAGE)
    return {
        file.name.removesuffix(".sql"): prepend_required_ctes(file.read_text())
        for area in AREAS
        for file in sorted((root / area).iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }


def prepend_required_ctes(query: str) -> str:
    """Prepend the CTEs from `terms.sql` that `query` references directly or transitively."""
    ctes = (resources.files(_PACKAGE) / "terms.sql").read_text().strip().split("\n\n")
    required: list[str] = []
    for cte in reversed(ctes):
        name = re.search(r"^(\w+) AS", cte, re.MULTILINE)[1]
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *required)):
            required.insert(0, cte.removesuffix(","))
    return (
        "WITH\n" + ",\n".join(required) + f"\nSELECT * FROM (\n{query})"
        if required
        else query
    )
