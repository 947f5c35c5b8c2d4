"""Job discovery and reference SQL lookup."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tracelake.plans import (
    ingest,
    learning,
    metadata,
    services,
    spans,
    storage,
    streams,
    traces,
    trees,
)

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    ingest,
    streams,
    storage,
    spans,
    trees,
    traces,
    metadata,
    services,
    learning,
)


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for package in JOB_PACKAGES
        for name, job in vars(package).items()
        if inspect.isfunction(job)
        and job.__module__ == package.__name__
        and not name.startswith("_")
    }


def with_common_ctes(query: str) -> str:
    """Prepend the shared CTEs to `query`, producing a single DuckDB statement over the input tables."""
    common_ctes = (resources.files(__package__) / "terms.sql").read_text(
        encoding="utf-8"
    )
    return f"{common_ctes}SELECT * FROM (\n{query}\n)"


def find_package_sql(package: str, name: str) -> str | None:
    """Load `<name>.sql` from `package` with the shared CTEs prepended, or return None if the file does not exist."""
    sql_file = resources.files(package) / f"{name}.sql"
    return (
        with_common_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def get_reference_sql(job: Job) -> str | None:
    """Return the job's reference query, or None if its result cannot be expressed in SQL."""
    return find_package_sql(job.__module__, job.__name__)
