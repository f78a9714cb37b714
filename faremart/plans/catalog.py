"""Registry of the public queries from all packages, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from faremart.plans.analytics import queries as analytics
from faremart.plans.ingest import queries as ingest
from faremart.plans.models import queries as models
from faremart.plans.quality import queries as quality
from faremart.plans.warehouse import queries as warehouse

NAMED_QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ingest, warehouse, quality, analytics, models)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
