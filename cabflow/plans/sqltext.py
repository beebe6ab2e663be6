"""Reference SQL: plain DuckDB-dialect statements that restate what a query
returns, used by the tests to check the DataFrame plans on the same tables.

Queries that build on other models compose them as common table expressions.
"""

from __future__ import annotations


def compose(ctes: list[tuple[str, str]], body: str) -> str:
    """``WITH name AS (sql), ... body``; later entries may use earlier names."""
    if not ctes:
        return body
    parts = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in ctes)
    return f"WITH {parts}\n{body.strip()}"
