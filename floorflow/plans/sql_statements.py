"""Plain SQL statements of what the jobs compute, used to cross-check them.

Each ``sql/<job>.sql`` file states a job's result over the input tables,
registered as views under their table names, in a brute-force way (pairs are
really joined, hours really enumerated), so it checks the scalable Spark plan
with an independent formulation.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files("floorflow.plans").joinpath("sql").iterdir()
        if p.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """The SQL statement of job ``name``."""
    return resources.files("floorflow.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
