"""Expected-result SQL of the queries whose result SQL can state, for testing.

Each query's SQL lives in a ``.sql`` file named after the query, beside the plan
module that implements it. The SQL is written for DuckDB over the raw source
tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    out = {}
    for path in sorted(_PACKAGE.rglob("*.sql")):
        out[path.stem] = path.read_text()
    return out
