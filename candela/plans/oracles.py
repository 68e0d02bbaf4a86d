"""DuckDB SQL that states what a job returns, for checking the Spark jobs.

Each job with a plain-SQL statement of its result has a ``.sql`` file in
``candela/plans/sql/``, beside the jobs, named after the job; the SQL reads the
stored tables as views of the same names.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    folder = resources.files("candela.plans") / "sql"
    out = {}
    if folder.is_dir():
        for item in sorted(folder.iterdir(), key=lambda p: p.name):
            if item.name.endswith(".sql"):
                out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
