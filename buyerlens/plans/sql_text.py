"""Reference DuckDB SQL for the analyses that have exact results.

The queries favour clear correctness over performance. Tests validate the Spark plans against them.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())


def load_statement(name: str) -> str:
    """Load a SQL statement with its includes expanded, so it depends only on the input tables."""
    return expand_includes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace every ``${name}`` in ``sql`` with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
