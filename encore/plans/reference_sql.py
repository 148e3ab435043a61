"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each `sql/<job>.sql` reads the stored tables registered as views under their names. A file may
use another file's result as a subquery by naming it `{{other}}`; `{{fact}}` stands for
`listening_fact_build`.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


_ALIASES = {"fact": "listening_fact_build"}
_TOKEN = re.compile(r"\{\{(\w+)\}\}")


def load(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _TOKEN.sub(lambda m: _strip_comments(load(_ALIASES.get(m.group(1), m.group(1)))), text)


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
