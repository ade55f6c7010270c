"""Cast and validate individual input lines. None of these transformations shuffle."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame

from spendloom.functions import cells
from spendloom.functions.sql import evaluate_once, comma_join, struct
from spendloom.model import MAX_NAME_LENGTH, Feed

# Codegen emits one Java method per step, and the JVM does not JIT-compile methods larger than 8,000 bytes.
_CELLS_PER_STEP = 3


def type_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Cast the string cells to their declared types, or null if unparseable; other columns pass through.

    Adds a ``problem`` column that is null for valid lines and otherwise names the first error: ``bad_date in date``.
    """
    passthrough = [name for name in lines.columns if name not in feed.cells]
    for batch in batched(
        (name for name in feed.cells if name not in feed.names), _CELLS_PER_STEP
    ):
        exprs = (
            f"{_cast_cell(name, feed)} AS {name}" if name in batch else name
            for name in (*passthrough, *feed.cells)
        )
        lines = lines.selectExpr(evaluate_once(*exprs))
    cases = [
        f"WHEN {cond} THEN '{error} in {name}'"
        for name in feed.cells
        for cond, error in _cell_checks(name, feed)
    ]
    return lines.selectExpr("*", f"CASE {' '.join(cases)} END AS problem")


def line_problems(feed: Feed) -> list[str]:
    """List all possible ``problem`` values for a single line."""
    return [
        f"{error} in {name}"
        for name in feed.cells
        for _, error in _cell_checks(name, feed)
    ]


def valid_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the typed lines in which no cell is unparseable, missing or too long."""
    return type_lines(lines, feed).filter("problem IS NULL").drop("problem")


def invalid_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw invalid lines, each with a ``problems`` array of ``column_name``, ``problem``, ``cell_text``."""
    passthrough = [name for name in lines.columns if name not in feed.cells]
    typed = type_lines(lines.selectExpr("*", f"{struct(*feed.cells)} AS text"), feed)
    results = [
        struct(
            f"'{name}' AS column_name",
            f"{_cell_problem(name, feed)} AS problem",
            f"text.{name} AS cell_text",
        )
        for name in feed.cells
    ]
    return typed.filter("problem IS NOT NULL").selectExpr(
        *passthrough,
        "text.*",
        f"filter(array({comma_join(*results)}), cell -> cell.problem IS NOT NULL) AS problems",
    )


def explode_invalid_cells(invalid_df: DataFrame) -> DataFrame:
    """Explode the output of ``invalid_lines`` into one row per invalid cell."""
    return invalid_df.selectExpr("file_name", "line_no", "inline(problems)")


def _cast_cell(name: str, feed: Feed) -> str:
    match feed.cells[name]:
        case "date":
            return cells.to_date(name, feed.date_formats)
        case "bigint":
            return cells.to_bigint(name)
        case "double":
            return cells.to_double(name)
        case unsupported_type:
            raise ValueError(f"a feed cannot have the {unsupported_type} column {name}")


def _cell_checks(name: str, feed: Feed) -> list[tuple[str, str]]:
    """Return the validation checks for a typed cell as (failure condition, error code) pairs."""
    if name in feed.names:
        return [
            (f"coalesce({name}, '') = ''", "missing"),
            (f"length({name}) > {MAX_NAME_LENGTH}", "too_long"),
        ]
    return [(f"{name} IS NULL", "bad_number" if name in feed.numbers else "bad_date")]


def _cell_problem(name: str, feed: Feed) -> str:
    """Build the SQL for a cell's error code, using the raw text to distinguish missing from unparseable dates."""
    missing = (
        [(f"coalesce(text.{name}, '') = ''", "missing")]
        if feed.cells[name] == "date"
        else []
    )
    return (
        "CASE "
        + " ".join(
            f"WHEN {cond} THEN '{error}'"
            for cond, error in missing + _cell_checks(name, feed)
        )
        + " END"
    )
