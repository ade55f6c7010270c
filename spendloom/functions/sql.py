"""General helpers for writing Spark SQL expressions."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_NEEDS_ESCAPING = re.compile(r"['\\]|\$\{|[^ -~]")


def to_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return (
        timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc) - EPOCH
    ) // timedelta(microseconds=1)


def from_micros(micros: int | None) -> datetime | None:
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def literal(value: str | date | datetime) -> str:
    """Build a SQL literal that is independent of session settings. Naive datetimes are treated as UTC.

    Strings that would need escaping are hex-encoded to prevent SQL injection through patterns or file names.
    """
    if isinstance(value, datetime):
        return f"timestamp_micros({to_micros(value)}L)"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if _NEEDS_ESCAPING.search(value):
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    return f"'{value}'"


def array_literal(values: Iterable[object], element_type: str) -> str:
    """Build a constant array that is a single node in the query plan, regardless of its length."""
    return f"from_json({literal(json.dumps(list(values)))}, 'array<{element_type}>')"


def comma_join(*expressions: str) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def struct(*expressions: str) -> str:
    return f"struct({comma_join(*expressions)})"


def evaluate_once(*named_expressions: str) -> str:
    """Wrap expensive ``expression AS name`` columns in a single-row generator so they are evaluated once.

    Catalyst pushes a filter through a projection by inlining the projected expression, which would evaluate it
    again, often on many more rows. Filters on a generator's output are not pushed down.
    """
    return f"inline(array({struct(*named_expressions)}))"


def differs_beyond_tolerance(left: str, right: str, tolerance: float = 0.0) -> str:
    """Check whether exactly one number is null, or they differ by over ``tolerance`` times the larger magnitude."""
    exceeds = (
        f"abs({left} - {right}) > {tolerance}D * greatest(abs({left}), abs({right}))"
        if tolerance
        else "NULL"
    )
    return f"coalesce({exceeds}, NOT {left} <=> {right})"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return f"IF({denominator} > 0, {numerator} / {denominator}, NULL)"


def cpm(cost: str = "cost", impressions: str = "impressions") -> str:
    """Return the cost per thousand impressions, or null if there are no impressions."""
    return f"try_divide({cost} * 1000, {impressions})"
