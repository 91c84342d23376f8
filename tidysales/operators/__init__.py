"""DataFrame operators: column tidying, reshaping, lineage, quality checks and reports.

`sql/` holds, for most reports, the same result written as plain SQL over the input tables
(DuckDB dialect), used to check the Spark plans against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text that states what a report returns, by report name."""
    return (resources.files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in (resources.files(__name__) / "sql").iterdir() if p.name.endswith(".sql"))
