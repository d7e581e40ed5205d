"""Reference SQL (DuckDB dialect) stating what the simpler queries return.

Each file computes one query over the eight feeds registered as views under
their own names.  The SQL is written from the definitions, in the plain
join-filter-group shape, so comparing it with the DataFrame plans checks
the plans' rewrites (pre-aggregation, shared scans, multiplicity joins).
A file may include another one as a subquery with ``{{name}}``.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The SQL text of ``name`` with includes expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
