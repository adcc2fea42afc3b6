"""Registry of jobs that can be run by name.

A job is a plain function of ``(spark, source)`` that returns a DataFrame. ``source`` is a directory
of Parquet tables, or a mapping of table names to DataFrames. Jobs that write tables also take an
optional ``warehouse``; without one they write to a scratch warehouse.
"""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

JOB_PACKAGES = ("plans", "quality", "history", "reports", "streaming", "models")

Job = Callable[..., DataFrame]
JobT = TypeVar("JobT", bound=Job)

_JOB_REGISTRY: dict[str, Job] = {}


def job(function: JobT) -> JobT:
    """Register ``function`` as a job under its own name, and return it unchanged."""
    _JOB_REGISTRY[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover and return all jobs that run on plant tables, keyed by name."""
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"millgauge.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOB_REGISTRY.items()))
