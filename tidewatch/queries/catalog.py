"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewatch.queries import (
    estimates,
    ingest,
    items,
    lateness,
    logins,
    models,
    operators,
    orders,
    streams,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingest,
    items,
    traffic,
    logins,
    orders,
    lateness,
    streams,
    estimates,
    models,
    operators,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
