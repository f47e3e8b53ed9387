"""Reference DuckDB queries that define the expected output of each report and job.

The queries live in the `sql` folder next to the code. They are not designed to scale, which keeps
them short enough to read as a specification. The tests compare the Spark results against them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_plain_sql(query: Callable) -> str | None:
    """Return the reference SQL for a report or job with default arguments, or None if missing."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
