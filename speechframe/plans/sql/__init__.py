"""Reference SQL (DuckDB dialect) stating what some jobs return, over views
named after the corpus tables.  Used by the test suite to check the Spark
plans against an independent engine."""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
