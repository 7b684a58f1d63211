"""Reference SQL kept beside the jobs it checks.

Some jobs have a plain-SQL statement of their answer over the dump-form tables
(registered as views named ``title_basics``, ``title_ratings`` and so on).  The
statements are written for DuckDB and serve as independent checks of the
Spark plans; each lives in ``<job name>.sql`` next to the module holding the
job's code.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).parent


@lru_cache(maxsize=1)
def _index() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(_index())


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return _index()[name].read_text()
