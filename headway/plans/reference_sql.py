"""DuckDB SQL stating what queries return, kept beside the jobs as ``.sql`` files.

Each ``sql/<query>.sql`` is one statement over the input tables registered as
views under their own names. Shared common-table expressions live in
``sql/_<name>.sql`` and are spliced in where a statement says ``{{name}}``.
Tests run the statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _expand(text: str) -> str:
    def fragment(match: re.Match) -> str:
        return _expand((SQL_DIR / f"_{match.group(1)}.sql").read_text().strip())

    return _INCLUDE.sub(fragment, text)


def reference_sql() -> dict[str, str]:
    """``{query name: SQL}`` for every query with a reference statement."""
    return {p.stem: _expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
