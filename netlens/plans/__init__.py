"""Query plans: each function reads the tables under a data root and returns
the query's DataFrame.  Side-effecting jobs (writing state tables, exports)
live beside them as ``run_*`` functions built on the same plans.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what query ``name`` returns, if there is one."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
