"""Loads the reference SQL queries stored alongside the jobs.

Each ``.sql`` file defines a job's expected result in DuckDB's dialect and is not tuned for scale.
The tests compare job output against these queries. A file can include another with ``{{name}}``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def load_sql(name: str) -> str:
    """Return the query in ``<name>.sql`` with its includes expanded recursively."""
    paths = list(Path(__file__).parent.rglob(f"{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"expected one {name}.sql, found {len(paths)}")
    template = paths[0].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: "\n" + load_sql(match[1]), template)
