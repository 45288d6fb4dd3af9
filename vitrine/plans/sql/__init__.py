"""DuckDB SQL that states some jobs' results directly from the input tables.

Each file is named after the job it checks and reads the input tables as views
of the same names (``order_pages``, ``kit_sheet``, ``product_sheet``,
``warehouse_customers``, ``warehouse_lines``).  The tests compare the Spark job
with it; the SQL is deliberately written a different way (JSON path access,
window functions) so that it checks the job rather than repeating it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
