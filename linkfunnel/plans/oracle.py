"""DuckDB statements that restate what each query returns.

Each ``<name>.sql`` file beside the plans is one statement over views named
``selected_events``, ``created_events``, ``disconnected_events`` and
``export_lines``. Its first line may name shared fragments
(``-- needs: events facts``); fragments are ``<name>.cte.sql`` files holding
common table expressions. They are written with plain joins and
inequalities, a different method from the Spark plans, and serve as tests.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_NEEDS = re.compile(r"^--\s*needs:(.*)$", re.MULTILINE)


def _needs(text: str) -> list[str]:
    m = _NEEDS.search(text)
    return m.group(1).split() if m else []


def _fragments(names: list[str], seen: list[str]) -> list[str]:
    for name in names:
        if name in seen:
            continue
        text = (_HERE / f"{name}.cte.sql").read_text()
        _fragments(_needs(text), seen)
        seen.append(name)
    return seen


def statement(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    parts = [_NEEDS.sub("", (_HERE / f"{f}.cte.sql").read_text()).strip() for f in _fragments(_needs(body), [])]
    body = _NEEDS.sub("", body).strip()
    if not parts:
        return body
    recursive = re.match(r"(?is)^with\s+recursive\s", body)
    head = ("WITH RECURSIVE " if recursive else "WITH ") + ",\n".join(parts)
    own = re.match(r"(?is)^with(\s+recursive)?\s", body)
    if own:
        return head + ",\n" + body[own.end():]
    return head + "\n" + body


def available() -> list[str]:
    """Names of all queries with a statement."""
    return sorted(p.name[: -len(".sql")] for p in _HERE.glob("*.sql") if not p.name.endswith(".cte.sql"))
