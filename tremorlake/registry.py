"""The registry of runnable jobs.

A job is a function `(spark, data_dir, ...) -> DataFrame` that reads the input tables in
`data_dir`. The `@job` decorator exposes it on the command line without changing its behaviour.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "analysis",
    "cleaning",
    "dashboard",
    "models",
    "plans",
    "questions",
    "seismicity",
    "streaming",
)

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register `function` as a job under its own name."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"tremorlake.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
