"""Helpers for predefined queries, which take a session and a directory and return a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.catalog import open_model
from tillbook.sources.warehouse import Warehouse

_QUERY_PACKAGES = (
    "extract",
    "ingest",
    "audit",
    "reports",
    "directory",
    "plans",
    "streaming",
    "insights",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in each package's `queries` module, keyed by name."""
    modules = (
        importlib.import_module(f"tillbook.{package}.queries")
        for package in _QUERY_PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def run_in_scratch_warehouse(
    job: Callable[..., None], spark: SparkSession, folder: str, *args, **kwargs
) -> Warehouse:
    """Run `job` on the tables in `folder` and return a new scratch warehouse with its output."""
    model = open_model(spark, folder)
    output = Warehouse.scratch(spark)
    job(model, output, *args, **kwargs)
    return output
