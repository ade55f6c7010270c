"""Helpers for the relational operations used throughout the library."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.sql import literal
from spendloom.model import FEEDS, Feed
from spendloom.session import map_concurrently


def aggregate(df: DataFrame, keys: Iterable[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``, each written as ``expression AS name``."""
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def sum_exprs(columns: Iterable[str], prefix: str = "") -> list[str]:
    """Build a sum expression for each column, aliased to the column name with an optional ``prefix``."""
    return [f"sum({name}) AS {prefix}{name}" for name in columns]


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin before expensive work. AQE sizes partitions by bytes and would create too few."""
    return df.repartition(get_shuffle_partitions(df.sparkSession))


def union_feeds(
    build_df: Callable[[Feed], DataFrame], concurrently_in: SparkSession | None = None
) -> DataFrame:
    """Union the per-feed results with a leading ``feed`` column. Pass a session if ``build_df`` triggers Spark jobs."""
    results = (
        map_concurrently(concurrently_in, build_df, FEEDS)
        if concurrently_in
        else map(build_df, FEEDS)
    )
    return stack(
        df.selectExpr(f"{literal(feed.name)} AS feed", "*")
        for feed, df in zip(FEEDS, results)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but with null-safe equality on the join keys.

    Also use this to join a per-group aggregate back to its rows. A plain join would reuse the aggregate's
    partitioning, which prevents adaptive query execution (AQE) from splitting a hot key. This join hashes different
    expressions, so AQE measures the aggregate and then either broadcasts it or applies skew join handling.
    """
    renamed = right.toDF(
        *(f"right_{name}" if name in keys else name for name in right.columns)
    )
    joined = left.join(
        renamed, F.expr(" AND ".join(f"{key} <=> right_{key}" for key in keys)), how
    )
    if how in ("left_semi", "left_anti"):
        return joined
    key_columns = (
        [f"coalesce({key}, right_{key}) AS {key}" for key in keys]
        if how == "full"
        else keys
    )
    return joined.selectExpr(
        *key_columns,
        *(name for name in left.columns + right.columns if name not in keys),
    )


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the single-row DataFrame ``totals`` to every row, using a scalar subquery."""
    totals_struct = totals.selectExpr("struct(*)").scalar()
    return df.withColumn("totals", totals_struct).selectExpr(*df.columns, "totals.*")


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the sorted distinct ``date`` values. The result size is bounded by the date range, not the row count."""
    return sorted(row.date for row in df.selectExpr("date").distinct().collect())
