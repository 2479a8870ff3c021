"""Reference DuckDB queries that the tests use to verify each job's output.

``<job>.sql`` reads the input tables by name and can reference the shared views in ``views/`` as if they were
tables. The queries use simple brute-force methods, such as testing every cell against every edge.
"""

import re
from importlib import resources


def load_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each job that has one, keyed by job name."""
    sql_by_job = _read_sql_files("gridfold.plans", "sql") | _read_sql_files(
        "gridfold.streaming", "sql"
    )
    return {job: prepend_views(sql) for job, sql in sql_by_job.items()}


def prepend_views(sql: str) -> str:
    """Prepend the views that a statement depends on as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_VIEWS[name]})" for name in _resolve_view_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_view_dependencies(sql: str) -> list[str]:
    """Return a statement's transitive view dependencies in topological order."""
    referenced_views = [
        name for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql) if name in _VIEWS
    ]
    return list(
        dict.fromkeys(
            view
            for name in referenced_views
            for view in (*_resolve_view_dependencies(_VIEWS[name]), name)
        )
    )


def _read_sql_files(package: str, folder: str) -> dict[str, str]:
    files = sorted(
        (resources.files(package) / folder).iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }


_VIEWS = _read_sql_files(__name__, "views")
