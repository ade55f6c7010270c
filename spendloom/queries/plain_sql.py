"""What the queries return, stated in DuckDB SQL without regard for speed. Tests compare the two.

In a statement, ``{name}`` stands for the statement in ``name.sql`` as a subquery, and ``{name(table)}`` also
fills in that statement's ``$input``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_INCLUDE = re.compile(r"\{([a-z_]+)(?:\(([a-z_]+)\))?\}")


def load_sql(name: str, *more_folders: Path) -> str:
    """The complete statement of that name, looked up in ``more_folders`` before the library's own."""
    folders = (*more_folders, SQL_FOLDER, SQL_FOLDER / "shared")

    def statement(name: str, argument: str | None) -> str:
        paths = [folder / f"{name}.sql" for folder in folders]
        text = next(filter(Path.exists, paths), paths[0]).read_text(encoding="utf-8")
        return _INCLUDE.sub(
            lambda use: f"(\n{statement(*use.groups())})",
            text.replace("$input", argument or ""),
        )

    return statement(name, None)
