"""Reference DuckDB SQL over the input tables, which the tests compare with each query's result.

`<name>.sql` is stored next to the query `name`. A `(@part)` placeholder expands to the shared subquery `part.sql`.
The SQL assumes the default `Settings`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load a query's reference SQL, recursively expanding shared subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\(@(\w+)\)", lambda match: f"(\n{load_plain_sql(match[1])})", sql)
