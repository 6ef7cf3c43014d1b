"""Job discovery. A job is a public function ``(spark, source, ...)`` in one of the job packages."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans",
    "streaming",
    "quality",
    "reports",
    "estimates",
    "learning",
    "drilldowns",
)


def find_jobs(*packages: str) -> dict[str, Job]:
    """Return the jobs in the given packages, keyed by name. Defaults to all job packages."""
    jobs = {}
    for name in packages or JOB_PACKAGES:
        package = importlib.import_module(f"ordermart.{name}")
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs.update(
                {
                    name: job
                    for name, job in functions
                    if job.__module__ == module_info.name and _is_job(job)
                }
            )
    return jobs


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return parameters[:2] == ["spark", "source"] and not function.__name__.startswith(
        "_"
    )
