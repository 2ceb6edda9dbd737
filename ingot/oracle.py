"""Reference SQL (DuckDB dialect) stating what some queries return, used by the tests.

Each query's statement sits in ``<query>.sql`` next to the module that computes
it and reads the extract tables registered as views under their own names.
Shared steps (the cleansed tables, dimensions, facts and the monthly mart) are
written once as common-table-expression files ``_cte_<step>.sql``.  A file's
first line ``-- with: a, b`` names the steps it builds on; they are put in
front of it, each step once, dependencies first.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_WITH = re.compile(r"^--\s*with:\s*(.*)$")


def _deps(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    m = _WITH.match(first)
    return [d.strip() for d in m.group(1).split(",") if d.strip()] if m else []


def _step_files() -> dict[str, Path]:
    out = {}
    for p in _HERE.glob("*/_cte_*.sql"):
        out[p.stem[len("_cte_"):]] = p
    return out


def _resolve(names: list[str], steps: dict[str, Path], done: list[str]) -> None:
    for name in names:
        if name in done:
            continue
        _resolve(_deps(steps[name].read_text()), steps, done)
        done.append(name)


def compose(text: str) -> str:
    """A standalone statement: the named steps as one WITH list, then the query's own text."""
    steps = _step_files()
    order: list[str] = []
    _resolve(_deps(text), steps, order)
    if not order:
        return text
    ctes = [steps[n].read_text().strip() for n in order]
    body = "\n".join(line for line in text.splitlines() if not _WITH.match(line)).strip()
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--")).lstrip()
    joiner = "\n" if code.upper().startswith("SELECT") else ",\n"
    return "WITH " + ",\n".join(ctes) + joiner + body + "\n"


def reference_sql() -> dict[str, str]:
    out = {}
    for p in sorted(_HERE.glob("*/*.sql")):
        if p.stem.startswith("_cte_"):
            continue
        out[p.stem] = compose(p.read_text())
    return out
