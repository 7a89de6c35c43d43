"""Query registry: discovers the (spark, data_dir) functions in each package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "plans",
    "quality",
    "matching",
    "reports",
    "streaming",
    "graphs",
    "learning",
    "operators",
)


def all_queries() -> dict[str, Query]:
    modules = (import_module(f"playmart.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
