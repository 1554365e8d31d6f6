"""Discover the built-in queries: public functions with the signature ``(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = ("plans", "reports", "quality", "streaming", "estimates", "models")


@cache
def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries keyed by name, in package and module order."""
    queries = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"quayside.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for member in vars(importlib.import_module(module_info.name)).values():
                if _is_query(member) and member.__module__ == module_info.name:
                    queries[member.__name__] = member
    return queries


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    )
