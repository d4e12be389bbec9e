"""Reference SQL queries for validating job results with DuckDB.

Each query is in the ``sql`` directory of its job's package and reads the input tables by name. The queries
favour readability over performance. A ``{{name}}`` placeholder inlines another query as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement(name: str) -> str:
    """Load the named SQL query and recursively expand its placeholders."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{statement(match[1])})",
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
