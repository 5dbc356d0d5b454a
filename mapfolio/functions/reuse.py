"""Caching for large column expressions, which take several JVM calls per operator to build."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def built_once(build: Callable) -> Callable:
    """Memoize ``build`` on its hashable arguments and the SparkContext, since UDFs are bound to it."""
    cached_build = lru_cache(maxsize=32)(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def column_or_name(
    build: Callable[[Column], Column],
) -> Callable[[Column | str], Column]:
    """Let a single-column function also accept a column name, caching the expression per name."""
    build_from_name = built_once(lambda name: build(F.col(name)))
    return wraps(build)(
        lambda column: (build_from_name if isinstance(column, str) else build)(column)
    )
