"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file beside the job modules computes the query's result
over the landed tables registered as views under their own names.  The tests
run both sides and compare them as multisets.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files("loglens.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
