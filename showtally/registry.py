"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "showtally.plans.queries",
    "showtally.plans.stages",
    "showtally.quality.queries",
    "showtally.maintenance.queries",
    "showtally.audience.queries",
    "showtally.retrieval.queries",
    "showtally.assistant.queries",
    "showtally.learning.queries",
    "showtally.streaming.queries",
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions; each takes a SparkSession and a data directory."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(import_module(module)).items()
        if inspect.isfunction(function)
        and function.__module__ == module
        and name[0] != "_"
    }
