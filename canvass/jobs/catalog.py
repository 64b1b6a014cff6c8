"""Job registry: the public functions of the job modules, keyed by name."""

from collections.abc import Callable
from importlib import resources
from inspect import getdoc, isfunction

from pyspark.sql import DataFrame

from canvass.jobs import (
    calls,
    facts,
    learning,
    loading,
    precincts,
    progress,
    quality,
    replays,
    results,
    stores,
    streams,
    transfers,
)

Job = Callable[..., DataFrame]

MODULES = (
    loading,
    quality,
    results,
    progress,
    calls,
    transfers,
    precincts,
    facts,
    replays,
    stores,
    streams,
    learning,
)

JOBS: dict[str, Job] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def summary(job: Job) -> str:
    """Return the first line of a job's docstring, without inline code markup."""
    return getdoc(job).partition("\n")[0].replace("``", "")


def get_sql_statements() -> dict[str, str]:
    """Return the DuckDB reference queries over the input tables, keyed by job name."""
    sql_dir = resources.files(__package__) / "sql"
    files = {name: sql_dir / f"{name}.sql" for name in JOBS}
    return {
        name: file.read_text("utf-8") for name, file in files.items() if file.is_file()
    }
