"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from focuslake.queries import (
    app,
    assurance,
    audits,
    deliveries,
    device_data,
    entities,
    ingestion,
    metrics,
    predictions,
    publications,
    streams,
    syncing,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingestion,
    deliveries,
    entities,
    metrics,
    publications,
    assurance,
    audits,
    app,
    device_data,
    syncing,
    streams,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
