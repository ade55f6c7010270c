"""Extract the literal substrings that a Java regex requires in order to match.

The analysis is conservative: unsupported syntax is treated as requiring no literals.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

NO_REQUIRED_LITERALS = frozenset({""})

_QUOTED_OR_ESCAPED = re.compile(r"\\Q(.*?)(?:\\E|\Z)|\\.", re.DOTALL)
_TOKEN = re.compile(
    r"""
      (?P<literal>    \\[^A-Za-z0-9] | [^\\\[(){|?*+.^$] )
    | (?P<wildcard>   [.^$] | \\[dDsSwWhHvVRXbBAGZztnrfae] | \\[pP](?:\{[^}]*\}|[A-Za-z])
                      | \[ \^?+ \]?+ (?:\\[^c]|[^\[\]\\])*+ \] | \(\?[idmsuU-]*\) )
    | (?P<optional>   (?: [?*] | \{0+(?:,[0-9]*)?\} ) [?+]? )
    | (?P<repeated>   (?: \+ | \{[0-9]+(?:,[0-9]*)?\} ) [?+]? )
    | (?P<lookaround> \(\?<?[=!] )
    | (?P<group>      \( (?: (?!\?) | \?> | \?[idmsuU-]*: | \?<[A-Za-z][A-Za-z0-9]*> ) )
    | (?P<branch>     \| )
    | (?P<end>        \) )
    | (?P<unknown>    . )
    """,
    re.VERBOSE | re.DOTALL,
)


def extract_required_literals(pattern: str) -> frozenset[str]:
    """Return a set of literals such that every match of a valid pattern contains at least one, ignoring case."""
    tokens = list(
        _TOKEN.finditer(_QUOTED_OR_ESCAPED.sub(_escape_quoted_literal, pattern))
    )
    return (
        NO_REQUIRED_LITERALS
        if any(token["unknown"] for token in tokens)
        else _parse_alternatives(iter(tokens))
    )


def _escape_quoted_literal(found: re.Match) -> str:
    return (
        found[0] if found[1] is None else re.sub("[^A-Za-z0-9]", r"\\\g<0>", found[1])
    )


def _parse_alternatives(tokens: Iterator[re.Match]) -> frozenset[str]:
    """Parse a group and return its required literals. Branch items are characters or a subexpression's literals."""
    branches: list[list[str | frozenset[str]]] = [[NO_REQUIRED_LITERALS]]
    for token in tokens:
        items = branches[-1]
        match token.lastgroup:
            case "literal":
                items.append(token[0][-1])
            case "wildcard":
                items.append(NO_REQUIRED_LITERALS)
            case "optional":
                items[-1] = NO_REQUIRED_LITERALS
            case "repeated":
                items[-1] = frozenset(items[-1])
            case "group":
                items.append(_parse_alternatives(tokens))
            case "lookaround":
                _parse_alternatives(tokens)
                items.append(NO_REQUIRED_LITERALS)
            case "branch":
                branches.append([NO_REQUIRED_LITERALS])
            case "end":
                break
    literals = frozenset().union(*map(_pick_most_selective, branches))
    return NO_REQUIRED_LITERALS if "" in literals else literals


def _pick_most_selective(items: list[str | frozenset[str]]) -> frozenset[str]:
    """Pick the literal set with the greatest minimum length. All items must match, so any choice is safe."""
    candidates = []
    for is_literal, group in groupby(items, lambda item: isinstance(item, str)):
        candidates += [frozenset({"".join(group)})] if is_literal else group
    return max(
        candidates, key=lambda literals: (min(map(len, literals)), -len(literals))
    )
