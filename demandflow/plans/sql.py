"""Expected-result SQL of the jobs, one ``<job>.sql`` file beside the job code.

Each file states in plain SQL (DuckDB dialect, tables as views under their
own names) what a job returns.  The tests run both and compare; the SQL is
never used to compute results.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> expected-result SQL text."""
    out = {}
    for entry in resources.files("demandflow.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
