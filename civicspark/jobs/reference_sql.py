"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` computes that job's result from the landed tables
registered as views under their own names.  The test suite runs them in
DuckDB and compares the Spark jobs with them.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name)) as fh:
                out[name[:-4]] = fh.read()
    return out
