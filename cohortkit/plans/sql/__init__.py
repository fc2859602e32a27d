"""Plain-SQL statements of what several jobs return, one file per job.

Each file states a job's result in the straightforward logical shape, without
the plan rewrites of the DataFrame code, in a dialect DuckDB runs directly
over the source tables registered as views under their table names. The test
suite runs both and compares the rows, so each file is an independent check
of its job.
"""

from __future__ import annotations

import re
from importlib import resources


def statement(name: str) -> str:
    """The SQL text stating the result of job `name`; `@other` in a file stands for the text of `other`."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"@(\w+)", lambda reference: statement(reference[1]), text)


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and p.name[0] != "_")
