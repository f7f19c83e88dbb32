"""DuckDB statements that state, independently of Spark, what some tables hold.

Each ``sql/<name>.sql`` file computes one table from the raw input tables
registered as views under their own names.

* ``raw_history.sql`` holds common table expressions ending in ``history``
  (the stored versions), ``verdicts`` (batch checks) and ``newest`` (newest
  version per URL).  A file containing ``{raw_history}`` gets them in place.
* ``silver_<table>.sql`` files are single SELECTs over ``newest``.
* A file whose first lines are ``-- needs: name ...`` gets the raw-history
  expressions plus one expression per needed table, named after it.
* ``{file:name}`` stands for the statement of ``name.sql`` (used as a subquery).

Tests compare the Spark results with these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _needs(text: str) -> list[str]:
    needs = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs += line.split(":", 1)[1].split()
    return needs


def _body(name: str) -> str:
    return "\n".join(l for l in _text(name).splitlines() if not l.startswith("-- needs:"))


def _with_tables(names: list[str]) -> str:
    done: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs(_text(n)):
            visit(dep)
        if n not in done:
            done.append(n)

    for n in names:
        visit(n)
    history = _text("raw_history").rstrip()
    return history + "".join(f"\n, {n} AS (\n{_body(n)}\n)" for n in done)


def _inline(text: str) -> str:
    import re

    return re.sub(r"\{file:([a-z_]+)\}", lambda m: _inline(_text(m.group(1))), text)


def reference_sql(name: str) -> str:
    text = _inline(_text(name))
    if name.startswith("silver_"):
        return _with_tables([name]) + f"\nSELECT * FROM {name}"
    needs = _needs(text)
    if needs:
        return _with_tables(needs) + "\n" + _body(name)
    if "{raw_history}" in text:
        text = text.replace("{raw_history}", _text("raw_history"), 1).replace("{raw_history}", "")
    return text


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "raw_history")
