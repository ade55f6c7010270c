"""Expressions for raw CSV text: comma-delimited, double-quoted, with embedded quotes escaped by doubling."""

from __future__ import annotations

from collections.abc import Iterable

from spendloom.functions.sql import array_literal, literal

QUOTE = '"'

_QUOTED_CELL = r'(?<![^,\n])(?:"[^"]*+")++'

# Spark's CSV parser reserves NUL, the byte order mark and U+FFFF, and limits the number of cells per record.
_PARSER_SPECIAL_CHARS = ("\0", "\ufeff", "\uffff")
_PARSER_MAX_CELLS = 20_480


def mask_quoted_cells(text: str) -> str:
    """Replace each quoted cell with a one-letter placeholder, so all remaining commas and newlines are delimiters."""
    return f"regexp_replace({text}, r'{_QUOTED_CELL}', 'q')"


def has_unclosed_quote(line: str) -> str:
    """Check whether a line ends inside a quoted cell, meaning the record continues on the next line."""
    return f"""(contains({line}, '"') AND {mask_quoted_cells(line)} RLIKE '(^|,)q?"')"""


def is_unsafe_for_csv_parser(record: str) -> str:
    """Check whether ``from_csv`` might drop a character from the record or exceed its column limit."""
    char_checks = (
        f"contains({record}, {literal(char)})" for char in _PARSER_SPECIAL_CHARS
    )
    return (
        f"({' OR '.join(char_checks)} OR octet_length({record}) >= {_PARSER_MAX_CELLS})"
    )


def count_occurrences(text: str, character: str) -> str:
    """Count the occurrences of an ASCII character in the text."""
    return f"(octet_length({text}) - octet_length(replace({text}, '{character}')))"


def count_cell_quotes(line: str) -> str:
    """Count the quotes in a line that can open or close a cell, ignoring mid-cell quotes such as in ``5" ad``."""
    return count_occurrences(
        rf"""regexp_replace({line}, r'(?<=[^,"])"++(?!,|\r?\z)', '')""", QUOTE
    )


def strip_carriage_return(record: str) -> str:
    """Strip the trailing carriage return left by splitting CRLF text on line feeds."""
    return f"IF(endswith({record}, chr(13)), left({record}, length({record}) - 1), {record})"


def extract_first_record(text: str) -> str:
    """Return the text up to the first unquoted line ending."""
    return rf"regexp_extract({text}, r'^(?:{_QUOTED_CELL}|[^\r\n]|\r(?!\n))*+', 0)"


def split_record(record: str) -> str:
    """Split a record into unquoted cells, for layouts with no schema to define the column count."""
    cells = f"""regexp_extract_all(concat({record}, ','), r'((?:"[^"]*+")*+[^,]*+),')"""
    unquoted = """replace(substring(cell, 2, length(cell) - 2), '""', '"')"""
    return f"""IF(
        contains({record}, '"'),
        transform({cells}, cell -> IF(startswith(cell, '"') AND endswith(cell, '"'), {unquoted}, cell)),
        split({record}, ',')
    )"""


def absent_names(header_cells: str, names: Iterable[str]) -> str:
    """Return the ``names`` missing from the header, in the order given."""
    return f"array_except({array_literal(names, 'string')}, {header_cells})"


def name_positions(header_cells: str, names: Iterable[str]) -> str:
    """Return the zero-based index of each name's first occurrence in the header, or -1 if it is missing."""
    position = f"CAST(array_position({header_cells}, name) AS INT) - 1"
    return f"transform({array_literal(names, 'string')}, name -> {position})"


def other_names(header_cells: str, names: Iterable[str]) -> str:
    """Return the header cells that are not in ``names``, in file order."""
    return f"filter({header_cells}, cell -> NOT array_contains({array_literal(names, 'string')}, cell))"
