"""Compare Spark results with reference SQL or expected rows, ignoring row order and floating-point error."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_glob = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_glob}')"
        )
    return connection


def run_sql(query: str, data_dir: str) -> pa.Table:
    with connect(data_dir) as connection:
        cursor = connection.execute(query)
        column_names = [column[0] for column in cursor.description]
        rows = cursor.fetchall()
    return pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    )


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"\nfound  {left}\nwanted {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unexpected {actual_rows[len(expected_rows):][:3]}, missing {expected_rows[len(actual_rows):][:3]}"


def assert_matches_sql(result: pa.Table, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    assert result.column_names == expected.column_names
    assert_rows_equal(collect_rows(result), collect_rows(expected))


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: Sequence) -> list[tuple]:
    def to_sortable(value: object) -> tuple:
        if isinstance(value, (int, float)):
            return (0, float(f"{value:.11g}"), "")
        return (1, 0, "" if value is None else f"={value}")

    return [to_sortable(value) for value in row]
