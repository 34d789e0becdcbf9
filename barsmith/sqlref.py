"""Reference SQL kept beside the operators it states.

Some queries have a plain-SQL statement of their result (run over the same
tables registered as views under their names). Each lives in a ``.sql`` file
next to the module that builds the query; the test suite runs it in DuckDB
and compares it with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Every reference SQL file in the package, keyed by the query it computes."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    """Text of the reference SQL for query ``name``."""
    return sql_files()[name].read_text()
