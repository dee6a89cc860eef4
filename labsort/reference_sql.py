"""Reference SQL of the queries whose result plain SQL can state.

Each ``<query>.sql`` file beside an operator module is a DuckDB query over
the input tables registered as views under their table names.  A file may
build on other queries' SQL by naming them in a ``-- uses: a, b`` line; they
become common table expressions of the same names.  The test suite runs the
SQL and compares the rows with the Spark query of the same name.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def _uses(text: str) -> list[str]:
    return [n.strip() for m in _USES.finditer(text) for n in m.group(1).split(",") if n.strip()]


def _dependencies(name: str, texts: dict[str, str]) -> list[str]:
    """Queries ``name`` builds on, each after the ones it builds on itself."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        for d in _uses(texts[n]):
            if d in path:
                raise ValueError(f"circular uses: {' -> '.join(path + (d,))}")
            if d not in order:
                visit(d, path + (d,))
                order.append(d)

    visit(name, (name,))
    return order


def compose(name: str, texts: dict[str, str]) -> str:
    deps = _dependencies(name, texts)
    if not deps:
        return texts[name]
    ctes = ",\n".join(f"{d} AS (\n{texts[d]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{texts[name]}\n)"


def all_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package."""
    texts = {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.rglob("*.sql"))}
    return {name: compose(name, texts) for name in texts}
