"""Expected plan results, defined independently as DuckDB SQL over the snapshot's tables.

``sql/<plan>.sql`` is the reference query for the plan function of that name. A ``{{name}}``
placeholder includes the contents of ``sql/shared/<name>.sql``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

_SQL_DIR = files("postyard.plans") / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_sql(plan: Callable) -> bool:
    """Return whether the plan has a reference query for its exact result."""
    return (_SQL_DIR / f"{plan.__name__}.sql").is_file()


def load_sql(plan: Callable) -> str:
    """Load a plan's reference query with all includes expanded."""
    return expand_includes(
        (_SQL_DIR / f"{plan.__name__}.sql").read_text(encoding="utf-8")
    )


def expand_includes(sql: str) -> str:
    """Recursively replace ``{{name}}`` placeholders with shared SQL fragments."""

    def load_fragment(match: re.Match[str]) -> str:
        return expand_includes(
            (_SQL_DIR / "shared" / f"{match[1]}.sql")
            .read_text(encoding="utf-8")
            .strip()
        )

    return _INCLUDE_PATTERN.sub(load_fragment, sql)
