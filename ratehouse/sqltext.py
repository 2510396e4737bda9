"""Reference SQL for the Spark queries, written in DuckDB's dialect.

Each package stores its statements in its ``sql`` folder, named after what they compute. A file can
include another as a subquery with ``${name}``. Tests compare every Spark query against its
reference SQL.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL statement called ``name`` exists."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding its includes as subqueries."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", template)
