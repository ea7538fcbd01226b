"""Registry of the snapshot queries from all packages, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "plans",
    "insights",
    "maintenance",
    "quality",
    "history",
    "models",
    "streaming",
)


def snapshot_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules. Each takes a session and a snapshot directory."""
    modules = [import_module(f"skyledger.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
