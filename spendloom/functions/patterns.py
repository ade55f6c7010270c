"""Rule matching and name tokenization. Patterns are Java regexes, matched unanchored and case-insensitively."""

from __future__ import annotations

import re

from spendloom.functions.sql import literal

IGNORE_CASE = "(?iU)"

_LEADING_WILDCARD = re.compile(r"^\.\*(?![?+*{]|\\Q)")


def is_valid_regex(pattern: str) -> str:
    """Check whether a pattern column compiles, using the same JVM regex engine that will run it."""
    return f"(try_reflect('java.util.regex.Pattern', 'compile', {pattern}) IS NOT NULL)"


def search_pattern(pattern: str) -> str:
    """Make a pattern case-insensitive and strip a redundant leading ``.*``, which makes failed matches quadratic."""
    return IGNORE_CASE + _LEADING_WILDCARD.sub("", pattern)


def regex_match(text: str, pattern: str) -> str:
    """Check whether a constant pattern matches anywhere in ``text``."""
    return f"{text} RLIKE {literal(search_pattern(pattern))}"


def fold_case(text: str) -> str:
    """Case-fold text consistently with case-insensitive regex matching. The result is never shorter than the input.

    Both ``lower`` and ``upper`` are needed, and Catalyst drops the inner call unless another function separates them.
    """
    return f"upper(replace(lower(replace({text}, 'İ', 'i')), 'ς', 'σ'))"


def normalize_name(name: str) -> str:
    """Trim and lowercase a name."""
    return f"lower(trim({name}))"


def tokenize_name(name: str) -> str:
    """Normalize a name and split it on underscores, hyphens and spaces."""
    return f"split({normalize_name(name)}, '[_ -]')"


def generate_deletion_variants(word: str) -> str:
    """Return a word and its single-character deletions. Words one edit or transposition apart share a variant."""
    variant = f"concat(left({word}, i - 1), substring({word}, i + 1))"
    return f"array_distinct(transform(sequence(1, length({word}) + 1), i -> {variant}))"
