"""Parse raw CSV cells into typed values. An unparseable cell becomes null and never fails the job.

Spark's casts accept values that are invalid in a delivery (``7d``, ``Infinity``, tabs, ``2026-01``), so every cast
is guarded by a regex.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from spendloom.functions.sql import comma_join, literal

# Missing-value markers in an id or metric cell. All are parsed as zero.
BLANK_TOKENS = ("", "NA", "N/A", "NaN", "null")

_DATE_PATTERN = r"r'^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z'"
_SHORT_INTEGER_PATTERN = r"r'^[0-9]{1,18}\z'"
_DECIMAL_PATTERN = (
    r"r'^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z'"
)


def is_blank(cell: str) -> str:
    """Check whether an id or metric cell is null or a missing-value marker."""
    return f"({cell} IS NULL OR trim({cell}) IN ({comma_join(*map(literal, BLANK_TOKENS))}))"


def to_date(cell: str, fallback_formats: Sequence[str] = ()) -> str:
    """Parse a date as year-month-day, or with one of ``fallback_formats`` (Spark datetime patterns)."""
    iso_date = f"IF({cell} RLIKE {_DATE_PATTERN}, try_cast({cell} AS DATE), NULL)"
    return f"coalesce({comma_join(iso_date, *(_parse_formatted_date(cell, pattern) for pattern in fallback_formats))})"


def date_format_to_regex(pattern: str) -> str:
    """Convert a Spark datetime pattern to a regex that matches all dates in that format, with few false positives.

    Only years, months, days and common separators are supported. Other patterns yield a regex that matches anything.
    """
    if not re.fullmatch(r"[yMd ,./-]+", pattern):
        return ""
    tokens = re.finditer(r"(?P<name>M{3,})|(?P<number>(?:[yd]|M(?!MM))+)|.", pattern)
    token_regexes = {"name": ".+", "number": "[0-9+-]+"}
    return (
        "^"
        + "".join(
            token_regexes.get(token.lastgroup, f"[{token[0]}]") for token in tokens
        )
        + "$"
    )


def to_double(cell: str) -> str:
    """Parse a finite decimal number, treating blanks as 0. Adding zero normalizes ``-0`` to ``0``."""
    number = f"try_cast({cell} AS DOUBLE)"
    return f"""CASE
        WHEN {cell} RLIKE {_DECIMAL_PATTERN} THEN IF(abs({number}) < double('Infinity'), {number} + 0D, NULL)
        WHEN {is_blank(cell)} THEN 0D
    END"""


def to_bigint(cell: str) -> str:
    """Parse a decimal number and truncate it toward zero, treating blanks as 0."""
    return f"""CASE
        WHEN {cell} RLIKE {_SHORT_INTEGER_PATTERN} THEN CAST({cell} AS BIGINT)
        WHEN {is_blank(cell)} THEN 0L
        WHEN {cell} RLIKE {_DECIMAL_PATTERN} THEN {_extract_integer_part(cell)}
    END"""


def _parse_formatted_date(cell: str, pattern: str) -> str:
    """Parse a date after a regex prefilter, which is far cheaper than Spark's parser throwing on each bad value."""
    parsed = f"try_to_date({cell}, {literal(pattern)})"
    return f"IF({cell} RLIKE {literal(date_format_to_regex(pattern))}, IF({parsed} >= DATE '0001-01-01', {parsed}, NULL), NULL)"


def _extract_integer_part(cell: str) -> str:
    """Extract the integer part with string operations: a double would lose id digits and a decimal could round up.

    Twenty digits always overflow a BIGINT, so the width is capped at 20 regardless of the exponent.
    """
    digits = f"regexp_replace({cell}, '^[ +-]*[0.]*|[. ]|[eE].*', '')"
    fraction = f"regexp_extract({cell}, '[.]([0-9]*)')"
    exponent = f"coalesce(try_cast(regexp_extract({cell}, '[eE](.*)') AS DOUBLE), 0D)"
    width = f"CAST(least(greatest(length({digits}) - length({fraction}) + {exponent}, 0D), 20D) AS INT)"
    sign = f"IF(startswith(ltrim({cell}), '-'), '-0', '0')"
    return f"try_cast(concat({sign}, rpad({digits}, {width}, '0')) AS BIGINT)"
