"""Catalog of named queries: the public functions in the job packages that take ``(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("plans", "quality", "analytics", "streaming", "models")

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all queries by name. Each reads the input tables in ``data_dir`` and writes only to scratch space."""
    queries = {}
    for package_name in PACKAGES:
        package = importlib.import_module(f"pagetide.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "data_dir"]:
                    queries[name] = function
    return queries
