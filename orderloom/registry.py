"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom.audits import queries as audits
from orderloom.models import queries as models
from orderloom.plans import queries as plans
from orderloom.reports import queries as reports
from orderloom.sources import queries as sources
from orderloom.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all ``queries`` modules by name.

    Each takes a SparkSession and a data directory.
    """
    return {
        name: member
        for module in (plans, sources, audits, reports, streaming, models)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
