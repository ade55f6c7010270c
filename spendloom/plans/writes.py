"""Write plans for partial updates to stored tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame

from spendloom.model import Feed, Table
from spendloom.operators.relational import stack
from spendloom.operators.upsert import upsert
from spendloom.sources.store import Rewrite


def plan_upsert(
    table: Table,
    rows: DataFrame,
    dates: Collection[date] | None = None,
    resolve: Mapping[str, str] | None = None,
) -> Rewrite:
    """Plan an upsert of ``rows`` into the table by key. All rows must fall within ``dates``."""
    return Rewrite(
        table, lambda existing: upsert(existing, rows, table.as_stored, resolve), dates
    )


def plan_date_overwrite(
    table: Table, rows: DataFrame, dates: Collection[date]
) -> Rewrite:
    """Plan an overwrite of the table's data for ``dates`` with ``rows``."""
    return Rewrite(table, rows, dates)


def plan_rejected_files_update(
    feed: Feed, checked_files: DataFrame, rejected: DataFrame
) -> Rewrite:
    """Plan an update of ``feed.rejected`` for ``checked_files``, removing redelivered files that are now valid."""

    def update(existing: DataFrame) -> DataFrame:
        return stack(
            [existing.join(checked_files, "file_name", "left_anti"), rejected]
        ).hint("rebalance")

    return Rewrite(feed.rejected, update)
