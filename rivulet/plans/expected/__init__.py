"""Expected results of several jobs, stated as SQL (DuckDB dialect).

Each ``<name>.sql`` file computes the result of the job of the same name
over the tables registered as views under their own names. The test suite
runs them with DuckDB and compares the rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()
