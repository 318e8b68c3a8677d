"""Helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def built_once(build: Callable) -> Callable:
    """Memoize a function that builds large expressions, since each node requires JVM calls.

    Results are cached per SparkContext because expressions do not outlive their JVM.
    """
    cached = cache(lambda _context, *args, **kwargs: build(*args, **kwargs))

    @wraps(build)
    def wrapper(*args, **kwargs):
        return cached(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which can reference it multiple times.

    Otherwise each reference duplicates the expression in the plan, and nesting compounds this.
    """
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def literal_map(mapping: Mapping) -> Column:
    """Convert a small, non-empty dictionary to a map literal for lookups."""
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
