"""DuckDB SQL that states what several models return, used to test them.

Each ``sql/<name>.sql`` file is one SELECT over the stored tables registered
as views under their table names. A file may use another model's result as a
subquery by writing ``{{other_name}}``; ``reference_sql`` inlines it. Files
whose name starts with ``_`` are shared parts, not models.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    """Models that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The SQL of ``name`` with every ``{{model}}`` replaced by that model's SQL."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: "\n" + reference_sql(m.group(1)) + "\n", text)
