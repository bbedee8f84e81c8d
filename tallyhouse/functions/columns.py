"""Shared helpers for building column expressions."""

import functools
from collections.abc import Callable
from typing import ParamSpec, TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str

P = ParamSpec("P")
T = TypeVar("T")


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def reusable(build: Callable[P, T]) -> Callable[P, T]:
    """Memoize an expression builder. Calls with a Column argument bypass the cache.

    Each column operation is a JVM call, and planning a wide model makes thousands of them.
    Columns are immutable, so plans can share them.
    """
    cached_build = functools.cache(build)

    @functools.wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        is_cacheable = not any(
            isinstance(value, Column) for value in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper
