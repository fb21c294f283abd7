"""Discovery of the built-in queries."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tremorlake import plans, streaming
from tremorlake.plans import inputs

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every ``(spark, data_dir)`` function in the job modules, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                has_query_signature = list(inspect.signature(function).parameters) == [
                    "spark",
                    "data_dir",
                ]
                if has_query_signature and function.__module__ != inputs.__name__:
                    queries[name] = function
    return dict(sorted(queries.items()))
