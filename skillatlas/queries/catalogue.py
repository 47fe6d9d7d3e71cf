"""Registry of built-in reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skillatlas.queries import (
    clustering,
    deliveries,
    gaps,
    history,
    profiles,
    records,
    similarity,
    streams,
    topics,
)

_REPORT_MODULES = (
    records,
    deliveries,
    profiles,
    gaps,
    history,
    topics,
    similarity,
    clustering,
    streams,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _REPORT_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
