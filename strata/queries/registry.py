"""Registry for looking up built-in jobs by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "daily",
    "bronze",
    "silver",
    "anonymized",
    "quality",
    "gold",
    "layout",
    "history",
    "run_state",
    "executions",
    "streams",
    "matching",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    jobs = {}
    for topic in TOPICS:
        module = importlib.import_module(f"strata.queries.{topic}")
        for name, value in vars(module).items():
            if inspect.isfunction(value) and value.__module__ == module.__name__:
                if not name.startswith("_"):
                    jobs[name] = value
    return jobs
