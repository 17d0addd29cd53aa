"""DuckDB reference SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file reads the landed tables registered as views under
their table names.  A file whose first line is ``-- with: <fragment>`` is
appended to the CTEs of ``<fragment>.sql`` (fragment names start with an
underscore and are not queries); a fragment may itself name another.  Tests run them next to the Spark queries
and compare.
"""

from __future__ import annotations

from importlib import resources


def _texts() -> dict[str, str]:
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out


def _resolved(name: str, texts: dict[str, str]) -> str:
    text = texts[name]
    first, _, rest = text.partition("\n")
    if first.startswith("-- with: "):
        return _resolved(first[len("-- with: "):].strip(), texts).rstrip() + "\n" + rest
    return text


def reference_sql() -> dict[str, str]:
    """Query name -> complete SQL text, for every query file in this package."""
    texts = _texts()
    return {name: _resolved(name, texts) for name in sorted(texts) if not name.startswith("_")}
