"""Registration and discovery of job entry points."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

JOB_PACKAGES = ("reelwright.plans", "reelwright.streaming", "reelwright.models")


def _is_entry_point(function: Callable) -> bool:
    return getattr(function, "is_entry_point", False)


def entry_point(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a function that takes ``(spark, data_dir)`` as a job runnable from the CLI."""
    function.is_entry_point = True
    return function


@cache
def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Discover all ``@entry_point`` functions and return them keyed by name."""
    jobs = {}
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= inspect.getmembers(
                importlib.import_module(module.name), _is_entry_point
            )
    return dict(sorted(jobs.items()))
