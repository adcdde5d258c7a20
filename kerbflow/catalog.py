"""Catalog of jobs that run directly on a deployment's stored tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbflow import models, plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Return all public functions in the job packages with the signature `(spark, data_dir)`, keyed by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (streaming, plans, models)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
