"""Plain-SQL statements of the jobs, for checking them on a second engine.

Each job that has one keeps a ``<job>.sql`` file beside its code. The file
holds either a complete statement or, when it begins with a comma, CTEs and a
final SELECT that extend the shared definitions in ``basis.sql`` of the same
folder. The statements use the DuckDB dialect and read the input tables as
views named after them. They state what each job returns in the simplest form
(range joins, global row numbers), independent of how the Spark jobs compute it.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
# A statement may start with "-- as of: <SELECT ... AS fin>" to measure from
# another moment than the analysis date (the clamped end of a period).
_AS_OF = "-- as of:"
_DEFAULT_AS_OF = "SELECT analysis_formation AS fin FROM analysis_date"
_REPLACE = "-- replace:"


@cache
def _index() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql")) if p.stem != "basis"}


def names() -> list[str]:
    """Jobs that have a plain-SQL statement."""
    return sorted(_index())


def statement(name: str) -> str:
    """The complete statement for job ``name``.

    Leading comment lines adjust the shared definitions: ``-- as of: <SELECT>``
    measures from another moment than the analysis date, and
    ``-- replace: <text> => <text>`` swaps one fragment of ``basis.sql`` (the
    analysis window, the margin rule) for a variant of the same job.
    """
    path = _index()[name]
    lines = path.read_text().strip().splitlines()
    swaps = []
    while lines and lines[0].startswith("-- "):
        head = lines.pop(0)
        if head.startswith(_AS_OF):
            swaps.append((_DEFAULT_AS_OF, head[len(_AS_OF):].strip()))
        elif head.startswith(_REPLACE):
            old, new = head[len(_REPLACE):].split(" => ", 1)
            swaps.append((old.strip(), new.strip()))
    body = "\n".join(lines).strip()
    shared_path = path.parent / "basis.sql"
    if shared_path.exists() and (body.startswith(",") or body.upper().startswith("SELECT")):
        shared = shared_path.read_text().strip()
        for old, new in swaps:
            if old not in shared:
                raise ValueError(f"{name}: fragment not found in basis.sql: {old}")
            shared = shared.replace(old, new)
        return f"{shared}\n{body}"
    return body
