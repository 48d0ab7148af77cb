"""Reference SQL that tests run in DuckDB to get the expected result of each query.

``sql/{query}.sql`` is one statement over the tables of a data folder. A header line such as
``-- uses: store_facts`` includes the named views from ``sql/views`` as common table expressions.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Load the SQL statements, keyed by query name, with their view dependencies included."""
    return {
        path.stem: prepend_views(path.read_text())
        for path in sorted(folder.glob("*.sql"))
    }


def prepend_views(statement: str) -> str:
    """Prepend a statement's view dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Return a statement's transitive view dependencies in topological order."""
    header = re.match("-- uses: (.*)", statement)
    views = {}
    for name in header[1].split(", ") if header else []:
        view_sql = (SQL_FOLDER / "views" / f"{name}.sql").read_text()
        views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views
