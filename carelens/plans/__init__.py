"""Query plans, grouped by subject.  Each plan is a function of ``Tables``.

Next to the modules, ``<query>.sql`` files hold reference SQL (DuckDB
dialect, input tables as views named after them) for the queries whose
result plain SQL can state; the test-suite compares each job with it.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


# Queries whose result is by definition that of another query: the daily
# table kept current batch by batch equals the one computed in one pass.
SAME_RESULT = {"adherence_daily_incremental": "adherence_daily"}


def reference_sql() -> dict[str, str]:
    """Reference SQL per query name; ``{other}`` in a file stands for the result of another query."""
    files = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
    sql = {name: re.sub(r"\{([a-z_]+)\}", lambda m: f"({files[m[1]]})", text) for name, text in files.items()}
    sql.update({name: sql[other] for name, other in SAME_RESULT.items()})
    return sql
