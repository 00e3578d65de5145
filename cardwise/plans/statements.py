"""DuckDB statements that state what some queries return, used to test the Spark plans.

Each statement lives in ``sql/<query>.sql``. Statements that begin with ``SELECT`` or with
``,`` (more common-table expressions) build on the shared definitions in
``sql/portfolio_base.sql``; the others stand alone. Tables are visible under their own names.
"""

from __future__ import annotations

from importlib import resources

BASE = "portfolio_base"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have a statement."""
    folder = resources.files(__package__).joinpath("sql")
    names = [p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != BASE)


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def statement(name: str) -> str:
    """The complete DuckDB statement of a query."""
    body = _body(_text(name))
    if body[:6].upper() == "SELECT" or body.startswith(","):
        return _body(_text(BASE)) + "\n" + body
    return body
