"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    audits,
    bars,
    estimates,
    feed,
    fetches,
    files,
    history,
    indicators,
    market,
    models,
    signals,
    streams,
    ticks,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    feed,
    ticks,
    bars,
    indicators,
    fetches,
    history,
    files,
    audits,
    signals,
    market,
    estimates,
    models,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
