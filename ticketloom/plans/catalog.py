"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ticketloom.plans import (
    customers,
    devices,
    ingest,
    live,
    quality,
    texts,
    topic,
    upkeep,
    workload,
)

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the `ticketloom.plans` subpackages, keyed by name."""
    return {
        name: function
        for package in (
            ingest,
            live,
            upkeep,
            quality,
            topic,
            workload,
            customers,
            texts,
            devices,
        )
        for name, function in vars(package).items()
        if inspect.isfunction(function)
        and function.__module__ == package.__name__
        and not name.startswith("_")
    }
