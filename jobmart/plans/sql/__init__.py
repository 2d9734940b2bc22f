"""Reference SQL for the reports, as plain text over tables named as in the warehouse.

Each file states what one report returns in standard SQL (DuckDB dialect), so
the Spark plan can be checked against an independent formulation.  A file may
embed another with ``{{name}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: load(m.group(1)), text)
