"""Registry of queries by name. Each query takes a SparkSession and a location and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "extract",
    "plans",
    "warehouse",
    "quality",
    "reports",
    "streaming",
    "analytics",
    "learning",
)


def get_package_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = importlib.import_module(f"winledger.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
