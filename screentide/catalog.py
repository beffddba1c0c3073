"""The named jobs: functions of a session and a folder of input tables that return a DataFrame."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
_JobT = TypeVar("_JobT", bound=Job)

_JOB_PACKAGES = ("screentide.plans", "screentide.streaming")
_job_registry: dict[str, Job] = {}


def job(function: _JobT) -> _JobT:
    """List a function under its own name, so that the command line can run it."""
    _job_registry[function.__name__] = function
    return function


def get_jobs() -> dict[str, Job]:
    """Every named job, grouped by module."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(name)
        for module in pkgutil.walk_packages(package.__path__, f"{name}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items(), key=lambda item: item[1].__module__))
