"""Reference SQL definitions for validating job results against another engine.

A job's definition is `sql/<job name>.sql` next to its module, in DuckDB's dialect, over views named after
the stored tables. Definitions favour clarity over performance. A `-- uses: a, b` line declares
dependencies on shared CTEs in this package's own `sql` folder.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).with_name("sql")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's reference SQL as a self-contained statement, or None if it has no fixed expected result."""
    path = Path(inspect.getfile(job)).with_name("sql") / f"{job.__name__}.sql"
    return prepend_shared_ctes(path.read_text()) if path.exists() else None


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs that the statement depends on, directly or transitively."""
    ctes = _resolve_shared_ctes(sql)
    if not ctes:
        return sql
    cte_definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{sql}\n)"


def _resolve_shared_ctes(sql: str) -> dict[str, str]:
    ctes = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            cte_sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text()
            ctes |= _resolve_shared_ctes(cte_sql) | {name: cte_sql}
    return ctes
