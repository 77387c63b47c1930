"""Discover the built-in queries: public functions that require only ``(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedweir import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(function: Callable[..., object]) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def discover_queries() -> dict[str, Query]:
    """Return all built-in queries keyed by name, in module order."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and _is_query(function):
                    queries[name] = function
    return queries
