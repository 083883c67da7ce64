"""Reference queries in DuckDB SQL, used to cross-check the Spark jobs against a second engine.

Each package stores its queries in a ``sql`` folder, one file per result. Queries reference extract tables
by name. The placeholder ``${other}`` expands to the query in ``other.sql`` as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def has_sql(name: str) -> bool:
    return name in _files()


def get_sql(name: str) -> str:
    """Return the named query with all placeholders recursively expanded."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{get_sql(match[1])})",
        _files()[name].read_text(encoding="utf-8"),
    )
