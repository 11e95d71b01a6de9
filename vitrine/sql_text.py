"""Plain-SQL statements of what the jobs compute, for checking results with an independent engine.

Each `.sql` file beside the code it describes holds named sections (`-- name: relation`), each a single SELECT over
the nine feed tables or other sections. `statement(name)` assembles one runnable statement: the sections `name`
depends on, in file order, as a WITH list, then `SELECT * FROM name`. The text is written against DuckDB.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
SQL_FILES = (
    "plans/raw_layer.sql",
    "operators/integrity.sql",
    "marts/marts.sql",
    "reports/reports.sql",
    "streaming/streams.sql",
    "plans/refresh.sql",
)
_SECTION = re.compile(r"^-- name: (\w+)\s*$", re.MULTILINE)


@lru_cache(maxsize=1)
def sections() -> dict[str, str]:
    """All named sections, in dependency-friendly file order."""
    out: dict[str, str] = {}
    for rel in SQL_FILES:
        path = _PACKAGE / rel
        if not path.exists():
            continue
        text = path.read_text()
        parts = _SECTION.split(text)
        for name, body in zip(parts[1::2], parts[2::2]):
            body = "\n".join(line for line in body.strip().splitlines() if not line.startswith("-- "))
            out[name] = body.strip()
    return out


def _uses(body: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", body) is not None


def statement(name: str) -> str:
    """One runnable statement computing relation `name`."""
    known = sections()
    if name not in known:
        raise KeyError(name)
    needed = {name}
    order = list(known)
    for rel in reversed(order):
        if rel in needed:
            needed.update(other for other in order if other != rel and _uses(known[rel], other))
    ctes = [f"{rel} AS (\n{known[rel]}\n)" for rel in order if rel in needed]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def statement_over(body: str) -> str:
    """A runnable statement for `body`, a SELECT that may use any section by name."""
    known = sections()
    order = list(known)
    needed = {name for name in order if _uses(body, name)}
    for rel in reversed(order):
        if rel in needed:
            needed.update(other for other in order if other != rel and _uses(known[rel], other))
    ctes = [f"{rel} AS (\n{known[rel]}\n)" for rel in order if rel in needed]
    prefix = "WITH " + ",\n".join(ctes) + "\n" if ctes else ""
    return prefix + f"SELECT * FROM (\n{body}\n) result"


def names() -> list[str]:
    return list(sections())
