"""Jobs: each reads the tables it needs from a folder and returns one result DataFrame.

Reference SQL that states what a job returns sits beside it as ``NAME.sql``;
:func:`reference_sql` reads it.  The SQL runs in DuckDB over the same tables
and is used by the test suite to check the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB SQL that states what job ``name`` returns; ``<<OTHER>>`` in it stands for another job's statement."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"<<(\w+)>>", lambda other: reference_sql(other[1]), text)


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
