"""Reference SQL for validating query results in DuckDB.

Each statement is stored in a ``sql`` directory next to the code it validates and is named after
its result. Within a file, ``$name`` references another statement. The files exist only in the
source tree; they are not installed with the package, and no job depends on them.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_expected_sql(name: str) -> bool:
    """Return whether a reference SQL statement with this name exists."""
    return name in _SQL_FILES


def load_expected_sql(name: str) -> str:
    """Load the named statement with references expanded, ready to run against dataset views."""
    return expand_sql_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_references(sql: str) -> str:
    """Replace each ``$name`` with the referenced statement as a subquery."""
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{load_expected_sql(match[1])})", sql
    )
