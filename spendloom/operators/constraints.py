"""Schema and constraint checks that a database would enforce but Parquet does not."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendloom.functions.sql import comma_join, struct
from spendloom.model import Table
from spendloom.operators.relational import aggregate


class ConstraintError(ValueError):
    """Raised when data violates the target table's schema or constraints."""


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's columns in schema order, filling missing optional columns with null."""
    missing = [name for name in table.columns if name not in df.columns]
    if missing_required := [name for name in missing if name not in table.optional]:
        raise ConstraintError(
            f"{table.name} needs the columns {comma_join(*missing_required)}"
        )
    return df.selectExpr(
        *(
            f"CAST({'NULL' if name in missing else name} AS {sql_type}) AS {name}"
            for name, sql_type in table.columns.items()
        )
    )


def check_constraints(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per table constraint with its count of violating rows, computed in a single pass."""
    row_checks = [
        ("required", name, f"{name} IS NULL")
        for name in table.columns
        if name not in table.optional
    ]
    row_checks += [
        ("max_length", name, f"length({name}) > {limit}")
        for name, limit in table.max_lengths.items()
    ]
    violations_per_key = aggregate(
        conform_to_schema(df, table),
        table.key,
        *(
            f"count_if({condition}) AS broken_{i}"
            for i, (_, _, condition) in enumerate(row_checks)
        ),
        f"count(*) - 1 AS broken_{len(row_checks)}",
    )
    checks = [(kind, name) for kind, name, _ in row_checks] + [
        ("unique", comma_join(*table.key))
    ]
    totals = violations_per_key.selectExpr(
        *(f"coalesce(sum(broken_{i}), 0) AS broken_{i}" for i in range(len(checks)))
    )
    results = [
        struct(
            f"'{kind}' AS constraint_kind",
            f"'{names}' AS column_names",
            f"broken_{i} AS broken_rows",
        )
        for i, (kind, names) in enumerate(checks)
    ]
    return totals.selectExpr(
        f"'{table.name}' AS table_name", f"inline(array({comma_join(*results)}))"
    )
