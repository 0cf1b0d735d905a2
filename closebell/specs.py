"""Reference SQL that specifies each entry point's output, for validation with DuckDB.

The files live in the ``sql`` directory next to the code they describe. A ``{{name}}`` placeholder
expands to the query in ``sql/shared/name.sql``. The SQL assumes the UTC time zone and views named
after the input tables.
"""

import re
from importlib.resources import files

_SQL_DIRS = (files("closebell.plans") / "sql", files("closebell.streaming") / "sql")
_SHARED_SQL_DIR = files("closebell.plans") / "sql" / "shared"


def load_spec_sql(name: str) -> str:
    """Load ``name.sql`` and expand its shared query placeholders."""
    for sql_dir in _SQL_DIRS:
        if (file := sql_dir / f"{name}.sql").is_file():
            return expand_shared_sql(file.read_text(encoding="utf-8"))
    raise LookupError(f"There is no SQL named {name!r}")


def expand_shared_sql(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with its shared subquery."""

    def expand_placeholder(match: re.Match) -> str:
        subquery = (_SHARED_SQL_DIR / f"{match[1]}.sql").read_text(encoding="utf-8")
        return f"(\n{expand_shared_sql(subquery)})"

    return re.sub(r"\{\{(\w+)\}\}", expand_placeholder, sql)
