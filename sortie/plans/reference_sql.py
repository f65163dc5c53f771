"""Reference SQL of the campaign products, for DuckDB over the landed tables.

Each product has a plain, naive statement in ``sql/<name>.sql`` (range joins as
``BETWEEN``, no binning, no partitioning tricks), written independently of the
Spark plans so that tests can compare the two.  A file may start with
``-- needs: a, b`` to use other products by name; ``reference_sql`` inlines those
as common table expressions in dependency order.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@lru_cache(maxsize=None)
def _read(name: str) -> tuple[str, tuple[str, ...]]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    needs: list[str] = []
    body_lines = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- needs:"):
            needs.extend(n.strip() for n in stripped[len("-- needs:") :].split(",") if n.strip())
        elif stripped.startswith("--"):
            continue
        else:
            body_lines.append(line)
    return "\n".join(body_lines).strip().rstrip(";"), tuple(needs)


def available() -> list[str]:
    """Names of all statements, public and private."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """A single DuckDB statement computing product ``name`` from the landed tables."""
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cyclic reference SQL: {' -> '.join(stack + (n,))}")
        for dep in _read(n)[1]:
            visit(dep, stack + (n,))
        order.append(n)

    visit(name, ())
    body = _read(name)[0]
    deps = order[:-1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)[0]}\n)" for d in deps)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
