"""Load the ``.sql`` files that provide an independent DuckDB reference query for each job.

Jobs never run these queries; tests compare each job's output with its reference. A file is named
``<package>/<stem>`` and can include another as a subquery with ``{{<package>/<stem>}}``.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Return the named file's expanded SQL, which queries views named after the source tables."""
    package, stem = name.split("/")
    return expand(
        files(f"tillroll.{package}").joinpath("sql", f"{stem}.sql").read_text("utf-8")
    )


def expand(sql: str) -> str:
    """Recursively replace each ``{{<package>/<stem>}}`` placeholder with that file's SQL."""
    return re.sub(
        r"\{\{(\w+/\w+)\}\}", lambda match: f"\n{load_statement(match[1])}", sql
    )
