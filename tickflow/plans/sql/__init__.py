"""DuckDB statements that state what some jobs return, for cross-checking.

Each ``<job>.sql`` file is a self-contained query over views named after the
feed's tables. Statements over raw topic records share the good-tick rule
in ``good_ticks.sql``, spliced in where a file writes ``/*good_ticks*/``.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The statement stating what job ``name`` returns."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    if "/*good_ticks*/" in text:
        shared = resources.files(__package__).joinpath("good_ticks.sql").read_text()
        text = text.replace("/*good_ticks*/", shared.strip())
    return text


def available() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "good_ticks.sql"
    )
