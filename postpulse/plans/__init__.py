"""Named jobs: each wires a source, operators and (for some) a sink for a data folder."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over views named like the tables."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
