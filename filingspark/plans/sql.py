"""Reference SQL kept beside the jobs.

Each ``<name>.sql`` file in this folder states, in plain SQL over the input
tables registered under their own names, what the job of the same name
returns.  The test suite runs these statements in DuckDB and compares them
with the Spark jobs.
"""

from __future__ import annotations

from importlib.resources import files


def reference_sql(name: str) -> str:
    """The reference statement for job ``name``."""
    return (files("filingspark.plans") / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all jobs that have a reference statement."""
    return sorted(p.name[:-4] for p in files("filingspark.plans").iterdir()
                  if p.name.endswith(".sql"))
