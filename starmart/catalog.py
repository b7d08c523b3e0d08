"""Catalog of built-in queries: functions that take a SparkSession and a landing directory and return a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "warehouse",
    "quality",
    "deliveries",
    "dashboard",
    "cube",
    "analytics",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = (
        importlib.import_module(f"starmart.{package}.queries") for package in _PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
