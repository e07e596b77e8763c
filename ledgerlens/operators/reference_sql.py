"""DuckDB statements stating what each query returns, used to test the Spark operators.

Each ``sql/<query>.sql`` file may name other statements as ``{other}``; they
are inlined as sub-queries. The statements read the tables as views named
after them and use the default parameters.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER = re.compile(r"\{(_?[a-z_]+)\}")


@lru_cache(maxsize=None)
def statement(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return _PLACEHOLDER.sub(lambda m: statement(m.group(1)), body).strip()


def statements() -> dict[str, str]:
    """Every stated query; helper statements (names starting with '_') are left out."""
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
