"""Reference SQL (DuckDB dialect) that states what some queries return.

Each ``<query>.sql`` file beside this module computes the same rows as the
query of that name, over the input tables registered as views under their
own names.  The SQL is written independently of the Spark plans, with joins
and counts where the operators use windows, so the two check each other.
``{name}`` in a file stands for the SQL of another query.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return re.sub(r"\{(\w+)\}", lambda other: f"({load(other[1])})", (HERE / f"{name}.sql").read_text())


def load_all() -> dict[str, str]:
    return {p.stem: load(p.stem) for p in sorted(HERE.glob("*.sql"))}
