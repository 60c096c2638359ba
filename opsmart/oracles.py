"""Oracle SQL (DuckDB dialect) stating what some queries return.

Each ``operators/sql/<query>.sql`` file is a self-contained query over the
feed tables registered as views under their own names; the tests compare
the Spark result of that query with it.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("opsmart.operators") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
