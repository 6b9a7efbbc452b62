"""Discovery of the jobs that run over the stored tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from beatbook import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def _is_job(member: object, module: ModuleType) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )


def find_jobs() -> dict[str, Job]:
    """Return all `(spark, data_dir, ...)` functions in `plans` and `streaming`, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs |= {
                name: job for name, job in vars(module).items() if _is_job(job, module)
            }
    return jobs


def has_destination(job: Job) -> bool:
    """Return whether a job takes an output destination as its third argument."""
    return len(inspect.signature(job).parameters) > 2
