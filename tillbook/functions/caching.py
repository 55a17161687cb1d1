"""Memoization for column expressions that are expensive to build."""

from collections.abc import Callable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a function that builds column expressions from hashable arguments.

    Every Column operator is a JVM call, and building the checks for all entities takes thousands
    of them. Columns reference objects in that JVM, so the cache is keyed by SparkContext.
    """

    @cache
    def build_for_context(_context: SparkContext, *args) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args) -> Built:
        return build_for_context(SparkContext.getOrCreate(), *args)

    return wrapper
