"""Reference SQL (DuckDB dialect) stating what several jobs compute.

Each `<name>.sql` file is a plain query over the source tables registered as
views under their own names.  Tests run it next to the Spark job and compare
the results as multisets.  A line `{{other}}` stands for the whole query
`other.sql`, so a query over conformed tables can reuse their statements.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent


_INCLUDE = re.compile(r"^\{\{(\w+)\}\}$", re.M)


def reference_sql(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
