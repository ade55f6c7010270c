"""Base regex patterns for PII. Their matches are always reported, and they run in linear time on any input."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def kind_order(kind: str) -> tuple[int, str]:
    """Return a sort key that orders the base kinds as in ``KINDS``, then all others by name."""
    return (*KINDS, kind).index(kind), kind


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, kind_order(span.kind), span.end))


def base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding those that fail validation."""
    numeric_spans = (
        Span(kind, *match.span())
        for kind, pattern in _NUMBER_PATTERNS.items()
        for match in pattern.finditer(text)
        if _is_valid_match(kind, match[0])
    )
    return sort_spans([*_find_emails(text), *numeric_spans])


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Find each domain, then extend left over the local part without overlapping the previous address."""
    prev_email_end = prev_match_start = 0
    for match in _DOMAIN.finditer(text):
        min_start = max(prev_email_end, prev_match_start)
        start = min_start + len(text[min_start : match.start()].rstrip(_LOCAL_CHARS))
        prev_match_start = match.start()
        if start < match.start():
            prev_email_end = match.end()
            yield Span("email", start, prev_email_end)


def _is_valid_match(kind: str, matched_text: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in matched_text.split(".")
        )
    digits = [int(char) for char in matched_text if char.isdigit()]
    return (
        14 <= len(digits) <= 19 and passes_luhn(digits)
        if kind == "card"
        else 10 <= len(digits) <= 15
    )
