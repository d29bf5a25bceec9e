"""Reference SQL (DuckDB dialect) that the tests use to verify queries with exact results.

Each package stores its statements in its `sql` directory, one file per result. A statement can declare dependencies
on other statements with a line such as `-- uses: net_lines, rfm_scores`.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses:(.*)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_sql_names() -> list[str]:
    """Return the sorted names of all stored SQL statements."""
    return sorted(_find_sql_files())


def load_sql(name: str) -> str:
    """Load the named SQL statement and inline its dependencies so it only requires the raw tables."""
    return with_dependencies(_find_sql_files()[name].read_text(encoding="utf-8"))


def with_dependencies(statement: str) -> str:
    """Prepend a CTE for each dependency declared in the statement's `-- uses:` lines."""
    dependencies = [
        name.strip()
        for names in _USES_PATTERN.findall(statement)
        for name in names.split(",")
    ]
    body = _USES_PATTERN.sub("", statement).strip()
    if not dependencies:
        return body
    ctes = ",\n".join(f"{name} AS (\n{load_sql(name)}\n)" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
