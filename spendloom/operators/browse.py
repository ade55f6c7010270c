"""Dashboard queries over the stored report: date filtering, search, sorting, pagination and freshness."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame

from spendloom.functions.sql import comma_join, literal
from spendloom.model import REPORT_KEY, REPORT_VALUES
from spendloom.operators.rank_selection import SortOrder, ordered_slice

_DATE_PATTERN = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")
_NUMBER_OR_DATE_PATTERN = re.compile(r"[0-9.eE-]+")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. Both bounds are optional."""

    start: date | None = None
    end: date | None = None

    @classmethod
    def parse(cls, start: str | None, end: str | None) -> DateRange:
        """Parse the bounds of a request, ignoring any that is not a valid year-month-day date."""
        return cls(_parse_date(start), _parse_date(end))

    @property
    def condition(self) -> str:
        bounds = [(">=", self.start), ("<=", self.end)]
        return (
            " AND ".join(f"date {op} {literal(bound)}" for op, bound in bounds if bound)
            or "true"
        )


@dataclass(frozen=True)
class Page:
    """Pagination and sort options for the report. Nulls sort as the smallest values, and the report key breaks ties."""

    sort_by: str = "date"
    descending: bool = False
    number: int | Literal["last"] = 1
    size: int = 10

    def __post_init__(self) -> None:
        if self.sort_by not in REPORT_VALUES:
            raise ValueError(
                f"cannot sort by {self.sort_by!r}; choose one of {comma_join(*REPORT_VALUES)}"
            )
        if self.size < 1 or (self.number != "last" and self.number < 1):
            raise ValueError("page number and size start at 1")


def filter_dates(report: DataFrame, dates: DateRange) -> DataFrame:
    return report.filter(dates.condition)


def filter_by_date_ranges(
    report: DataFrame, requests: Mapping[str, DateRange]
) -> DataFrame:
    """Return each report row once per date range that contains it, with the range's name in ``request``."""
    name_exprs = comma_join(
        *(
            f"IF({dates.condition}, {literal(name)}, NULL)"
            for name, dates in requests.items()
        )
    )
    filtered = report.filter(
        " OR ".join(f"({dates.condition})" for dates in requests.values())
    )
    return filtered.selectExpr(f"explode(array({name_exprs})) AS request", "*").filter(
        "request IS NOT NULL"
    )


def search(report: DataFrame, query: str) -> DataFrame:
    """Return the rows where every term in ``query`` is a case-insensitive substring of some report value."""
    return report.filter(_search_condition(query))


def get_page(report: DataFrame, page: Page, total: int | None = None) -> DataFrame:
    """Return a page of rows, with their overall position in a leading ``row_no``. Passing ``total`` avoids a count.

    At any offset the page is computed as a top-k after a boundary row, which avoids sorting or copying the report.
    """
    columns = [
        name
        for name in dict.fromkeys([page.sort_by, *REPORT_KEY, *report.columns])
        if name in report.columns
    ]
    if page.number == "last":
        total = report.count() if total is None else total
    page_index = (
        max(total - 1, 0) // page.size if page.number == "last" else page.number - 1
    )
    return ordered_slice(
        report,
        SortOrder(columns, page.descending),
        page_index * page.size,
        page.size,
        total,
    )


def dashboard_view(
    report: DataFrame,
    dates: DateRange,
    query: str,
    page: Page,
    updated_at: datetime | None,
) -> DataFrame:
    """Return a page of search results within the date range, with both row counts and the report's last update time."""
    in_range = filter_dates(report, dates).selectExpr(*REPORT_VALUES)
    rows_in_range, rows_found = in_range.selectExpr(
        "count(*)", f"count_if({_search_condition(query)})"
    ).first()
    return get_page(search(in_range, query), page, rows_found).selectExpr(
        "*",
        f"{rows_in_range}L AS rows_in_range",
        f"{rows_found}L AS rows_found",
        f"timestamp({literal(updated_at) if updated_at else 'NULL'}) AS last_update",
    )


def _parse_date(text: str | None) -> date | None:
    match = _DATE_PATTERN.fullmatch(text or "")
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def _search_condition(query: str) -> str:
    """Build the SQL search predicate. Terms contain no spaces, so they cannot match across space-joined values."""
    predicates = []
    for term in dict.fromkeys(query.split()):
        search_all = _NUMBER_OR_DATE_PATTERN.fullmatch(term)
        exprs = [
            _format_for_display(name)
            for name, sql_type in REPORT_VALUES.items()
            if search_all or sql_type == "string"
        ]
        predicates.append(
            (
                len(exprs),
                f"contains(lower(concat_ws(' ', {comma_join(*exprs)})), lower({literal(term)}))",
            )
        )
    return " AND ".join(predicate for _, predicate in sorted(predicates)) or "true"


def _format_for_display(column: str) -> str:
    """Return SQL that formats a column for display, avoiding scientific notation (``1.2E7``) for large numbers."""
    string_expr = f"CAST({column} AS STRING)"
    if REPORT_VALUES[column] != "double":
        return string_expr
    decimal_expr = f"regexp_replace(CAST(try_cast({column} AS DECIMAL(38, 10)) AS STRING), '(?<![.])0+$', '')"
    return f"IF(abs({column}) BETWEEN 1e7 AND 1e21, {decimal_expr}, {string_expr})"
