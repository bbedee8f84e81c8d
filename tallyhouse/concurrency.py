"""Run independent Spark jobs concurrently so that none waits on another's straggler tasks."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run `steps` in threads and return their results. Errors are raised after all steps finish."""
    with ThreadPoolExecutor(len(steps)) as pool:
        # Wrap each step separately: each needs its own copy of Spark's thread-local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
