"""Job registry. Each job takes a SparkSession and an input directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "ingest", "quality", "reports", "streaming", "learning")

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the public functions defined in each package's `jobs` module, keyed by name."""
    modules = [import_module(f"tallyhouse.{package}.jobs") for package in PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
