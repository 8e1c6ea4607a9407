"""Reference SQL (DuckDB dialect) for queries whose result plain SQL states directly.

Each file computes one query's rows over the landed tables registered as views;
tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()
