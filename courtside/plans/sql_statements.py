"""Plain SQL statements of what some jobs return, kept beside the jobs.

Each ``sql/<name>.sql`` file states the result of the job of the same name
with the default parameters, over views named after the input tables. The
statements are written for DuckDB and serve as an independent check of the
Spark plans in the test suite.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of one job, without its leading comment lines."""
    text = resources.files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def names() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
