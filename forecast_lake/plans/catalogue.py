"""Discovery of the named queries."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from forecast_lake.plans import (
    climate,
    forecasts,
    ingesting,
    migration,
    monitoring,
    quality,
    scraping,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return every query in this package, keyed by function name."""
    return discover_queries(
        scraping, ingesting, forecasts, migration, quality, climate, monitoring
    )


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
