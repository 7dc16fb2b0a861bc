"""Query registry. Each query takes a SparkSession and an archive directory and returns a DataFrame."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "extract",
    "sources",
    "operators",
    "analysis",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = [import_module(f"floortally.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
