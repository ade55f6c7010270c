"""Date expressions that use UTC regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from spendloom.functions.sql import comma_join, literal


def to_utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def days_late(arrived_at: str) -> str:
    """Return the number of days from a row's ``date`` to its UTC arrival date."""
    return f"datediff({to_utc_date(arrived_at)}, date)"


def is_in_dates(dates: Iterable[date]) -> str:
    """Check whether a row's ``date`` is in ``dates``."""
    date_literals = comma_join(*map(literal, sorted(dates)))
    return f"date IN ({date_literals})" if date_literals else "false"
