"""SQL statements of some reports, for checking the Spark jobs against another engine.

Each ``sql/<report>.sql`` states what the report returns for its example parameters in
plain SQL over the tables registered as views under their own names. The statements
are written for DuckDB and are used only to check results, never to compute them.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def _body(name: str) -> str:
    lines = (_SQL_DIR / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--")).strip().rstrip(";")


def statement(name: str) -> str:
    """The statement, with ``{other}`` replaced by the statement of report ``other``."""
    text = _body(name)
    while _INCLUDE.search(text):
        text = _INCLUDE.sub(lambda m: _body(m.group(1)), text)
    return text


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in available()}
