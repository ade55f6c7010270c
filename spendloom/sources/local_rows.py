"""DataFrames built as local relations in the query plan, so reading them does not start a Python worker."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendloom.model import Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def create_local_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame, such as rules or messages, with the schema of ``table``. Missing values are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table.columns.items()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))
