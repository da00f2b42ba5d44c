"""Plain SQL statements of what the deterministic jobs return, for testing them.

Each ``<job>.sql`` file sits beside the code of its job and states the job's result
independently, in DuckDB's dialect, over the raw tables registered as views under their own
names. Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("operators", "plans", "streaming", "sources")


def statements() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a statement."""
    found: dict[str, str] = {}
    root = resources.files("tradewind")
    for folder in _FOLDERS:
        for entry in root.joinpath(folder).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(found.items()))


def statement(name: str) -> str:
    return statements()[name]
