"""Registry of jobs that can be run by name, and the reference SQL for their expected output."""

import importlib
import pkgutil
from collections.abc import Callable
from functools import cache
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGE_ROOT = Path(__file__).parent
_JOB_PACKAGES = ("tillhouse.plans", "tillhouse.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir)`` as a command-line job under its own name.

    ``data_dir`` holds the input datasets. Jobs that persist tables between runs also accept ``out_dir``; without
    it they write to a scratch directory that is deleted when the Spark application exits.
    """
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


@cache
def sql_files() -> dict[str, Path]:
    """Return the SQL files in the package's ``sql`` directories, keyed by file stem."""
    return {path.stem: path for path in _PACKAGE_ROOT.rglob("sql/*.sql")}


def expected_sql(name: str) -> str:
    """Return DuckDB SQL that independently computes a job's result; ``$other`` inlines ``other.sql``."""
    template = Template(sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {include: expected_sql(include) for include in template.get_identifiers()}
    )
