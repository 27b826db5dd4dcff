"""Memoization of column expressions that are expensive to build."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext


def built_once[**P, T](build: Callable[P, T]) -> Callable[P, T]:
    """Memoize an expression builder for calls that pass only column names, positionally.

    Every operator in an expression is a call into the JVM, and the parsers use so many that
    rebuilding them on each use would take longer than many jobs take to run.
    """

    @lru_cache
    def cached_build(_: SparkContext, *names: str) -> T:
        return build(*names)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        if kwargs or not all(isinstance(arg, str) for arg in args):
            return build(*args, **kwargs)
        return cached_build(SparkContext._active_spark_context, *args)

    return wrapper
