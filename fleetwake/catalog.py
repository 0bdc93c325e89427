"""Job discovery. A job is a public function whose first parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetwake import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs.update(
                (name, job) for name, job in functions if _is_job(job, module.name)
            )
    return jobs


def _is_job(function: Callable, module_name: str) -> bool:
    return (
        function.__module__ == module_name
        and not function.__name__.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    )
