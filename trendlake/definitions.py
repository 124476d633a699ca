"""Plain-SQL definitions of the queries.

Next to most queries lies ``sql/{name}.sql``, which states the same result in the most direct DuckDB
SQL, with no thought for scale. The jobs never run it; it documents them, and tests compare the two.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).parent / "plans" / "sql" / "shared_views.sql"


def with_shared_views(select: str) -> str:
    """A statement in which ``select`` can use the shared views over the input tables."""
    return f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{select}\n)"


def definition_sql(query: Callable) -> str | None:
    """The definition of a query over views named like the input tables, if it has one."""
    file = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_views(file.read_text(encoding="utf-8")) if file.exists() else None
    )
