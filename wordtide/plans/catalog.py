"""Discover named queries: public functions whose first parameters are ``(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_PACKAGES = ("wordtide.plans", "wordtide.streaming")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries, keyed by name in alphabetical order."""
    queries = {}
    for package in map(importlib.import_module, QUERY_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries.update((name, func) for name, func in functions if _is_query(func))
    return dict(sorted(queries.items()))


def stores_output(query: Callable[..., DataFrame]) -> bool:
    """Return whether the query takes ``output``, meaning it writes its own reports or tables."""
    return "output" in inspect.signature(query).parameters


def _is_query(func: Callable[..., object]) -> bool:
    parameters = list(inspect.signature(func).parameters)
    returns_dataframe = func.__annotations__.get("return") == "DataFrame"
    has_query_signature = parameters in (
        ["spark", "data_dir"],
        ["spark", "data_dir", "output"],
    )
    return (
        returns_dataframe and has_query_signature and not func.__name__.startswith("_")
    )
