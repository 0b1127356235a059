"""DuckDB SQL reference implementations of the exact queries, used to cross-check their results.

Each statement is stored in the `sql` folder next to its query and named after it. It expects the
tables to be registered as views, and may use the views defined in `shared_views.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def shared_views() -> str:
    """Return the WITH clause that defines the shared views."""
    return Path(__file__).with_name("shared_views.sql").read_text(encoding="utf-8")


def get_standalone_sql(query: Callable) -> str | None:
    """Return self-contained SQL for a predefined query, or None if the query is approximate."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_path.exists():
        return None
    return f"{shared_views()}\nSELECT * FROM (\n{sql_path.read_text(encoding='utf-8')})"
