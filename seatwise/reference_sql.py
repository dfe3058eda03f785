"""DuckDB SQL stating what a job returns at its default parameters.

Each `.sql` file lives in a `sql/` folder beside the module that implements
the job and is named after the job.  The SQL reads the tables as views named
after them; tests run it and compare its rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.glob("*/sql/*.sql"))}


def reference_sql(name: str) -> str | None:
    path = _files().get(name)
    return path.read_text() if path else None


def reference_sql_all() -> dict[str, str]:
    return {name: path.read_text() for name, path in _files().items()}
