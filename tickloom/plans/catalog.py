"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tickloom.plans import (
    archive,
    currencies,
    health,
    ingest,
    live,
    market,
    models,
    service,
    stocks,
    tables,
    topics,
    windows,
)

MODULES = (
    ingest,
    topics,
    tables,
    windows,
    live,
    service,
    archive,
    health,
    stocks,
    market,
    currencies,
    models,
)


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a module's jobs (the public functions it defines), in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {name: job for module in MODULES for name, job in discover_jobs(module).items()}
