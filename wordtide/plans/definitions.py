"""Reference SQL definitions that the tests use to verify each named query's results.

Each definition is a ``<query name>.sql`` file next to the query's module, in DuckDB's dialect. It
is written for clarity rather than scalability, and may use the standard tables and the common
table expressions in ``corpus.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame


def get_sql_definition(query: Callable[..., DataFrame]) -> str | None:
    """Return the reference SQL statement for ``query``, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    shared_ctes = Path(__file__).with_name("corpus.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
