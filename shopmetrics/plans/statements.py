"""Plain-SQL statements of what some analyses return, for cross-checking.

Each ``<name>.sql`` file beside an analysis states its result in standard SQL
over the raw store tables (registered as views under their table names), so
an independent engine can recompute it. They describe results; the Spark
plans do not use them.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = tuple(
    f"shopmetrics.plans.{area}" for area in ("experiments", "outcomes", "funnel", "journeys", "channels", "quality", "enrich", "sales", "customers", "planning", "tables")
) + ("shopmetrics.streaming",)


def statement(name: str) -> str | None:
    """The SQL statement for analysis ``name``, or None when there is none."""
    for package in _PACKAGES:
        try:
            folder = resources.files(package)
        except ModuleNotFoundError:
            continue
        candidate = folder / f"{name}.sql"
        if candidate.is_file():
            return candidate.read_text()
    return None


def all_statements() -> dict[str, str]:
    """Every available statement, keyed by analysis name."""
    found: dict[str, str] = {}
    for package in _PACKAGES:
        try:
            folder = resources.files(package)
        except ModuleNotFoundError:
            continue
        for item in folder.iterdir():
            if item.name.endswith(".sql"):
                found[item.name[: -len(".sql")]] = item.read_text()
    return dict(sorted(found.items()))
