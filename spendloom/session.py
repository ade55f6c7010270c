"""SparkSession defaults and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8
MAX_BATCH_ITEMS = 256

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load overflows the default codegen cache, so every streaming micro-batch would recompile all its classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Jobs add no class artifacts, and isolation makes each compilation look up many classes over the network.
    "spark.sql.artifact.isolation.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small delivery touches many date partitions, so avoid writing them all sequentially in a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession. ``SQL_DEFAULTS`` apply unless overridden by ``settings`` or ``spark-submit``."""
    spark = (
        SparkSession.builder.appName("spendloom")
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key) and key not in (settings or {}):
            spark.conf.set(key, value)
    return spark


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on the items in a thread pool, so one job's stragglers do not leave the cluster idle.

    Each thread inherits the caller's job group. Exceptions are raised only after all actions have finished.
    """
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def map_with_prefetch(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Like ``map``, but prefetch the next result in the background to keep cores busy during query planning."""
    with ThreadPoolExecutor(1) as pool:
        futures = []
        for item in items:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), item))
            if len(futures) > 1:
                yield futures.pop(0).result()
        if futures:
            yield futures.pop().result()


def map_in_batches(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Batch many short actions through ``map_concurrently`` to amortize the cost of propagating the job group."""
    batches = batched(
        items, min(len(items) // MAX_CONCURRENT_ACTIONS + 1, MAX_BATCH_ITEMS)
    )
    results = map_concurrently(spark, lambda batch: list(map(action, batch)), batches)
    return [result for batch in results for result in batch]
