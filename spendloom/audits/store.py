"""Profiles and control totals for the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from spendloom.functions.sql import literal
from spendloom.model import FEEDS, REPORT, STORED_TABLES, Table
from spendloom.operators.relational import aggregate, stack, sum_exprs
from spendloom.sources.store import Store


def profile_tables(store: Store, tables: Iterable[Table] = STORED_TABLES) -> DataFrame:
    """Return the row count, date coverage and last update time of each table, including empty tables."""

    def profile_table(table: Table) -> DataFrame:
        date_expr = "date" if table.is_dated else "CAST(NULL AS DATE)"
        return store.read(table).selectExpr(
            f"{literal(table.name)} AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {date_expr}) AS date_count",
            f"min({date_expr}) AS first_date",
            f"max({date_expr}) AS last_date",
            "max(updated_at) AS last_updated",
        )

    return stack(map(profile_table, tables))


def profile_days(facts: DataFrame) -> DataFrame:
    """Return a stored table's row count, rewritten row count, and first and last write times per date."""
    return aggregate(
        facts,
        ["date"],
        "count(*) AS row_count",
        "count_if(updated_at > created_at) AS rewritten_rows",
        "min(created_at) AS first_written",
        "max(updated_at) AS last_written",
    )


def control_totals(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Compute daily row count, impressions, clicks, cost and last update time for the fact tables and the report."""
    tables = {
        table.name: read_table(table)
        for feed in FEEDS
        for table in (feed.raw, feed.classified)
    }
    column_mapping = {
        "ad_impressions": "impressions",
        "ad_clicks": "clicks",
        "dsp_cost": "cost",
    }
    tables[REPORT.name] = read_table(REPORT).withColumnsRenamed(column_mapping)
    return aggregate(
        stack(
            df.selectExpr(f"{literal(name)} AS table_name", "*")
            for name, df in tables.items()
        ),
        ["table_name", "date"],
        "count(*) AS row_count",
        *sum_exprs(column_mapping.values()),
        "max(updated_at) AS last_updated",
    )
