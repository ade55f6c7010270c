"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame, SparkSession

from spendloom.queries import analytics, deliveries, learning, report, rules, store

QUERIES = {
    name: query
    for module in (deliveries, store, rules, report, analytics, learning)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Run the named query on an export. Audits, analyses and models of stored tables also run directly on a store."""
    if name not in QUERIES:
        raise ValueError(f"there is no query {name!r}")
    return QUERIES[name](spark, location)
