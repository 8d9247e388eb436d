"""Job registry. Each job takes a SparkSession and a dataset, and returns a DataFrame."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from playmart.analytics import jobs as analytics_jobs
from playmart.models import jobs as model_jobs
from playmart.plans import jobs as plan_jobs
from playmart.quality import jobs as quality_jobs
from playmart.sources.datasets import MissingInput
from playmart.star import jobs as star_jobs


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


JOBS = discover_jobs(star_jobs, quality_jobs, plan_jobs, analytics_jobs, model_jobs)


def parse_job_arguments(
    job_name: str, assignments: Iterable[str]
) -> dict[str, int | str]:
    """Parse NAME=VALUE strings into keyword arguments for a job's `str` and `int` parameters."""
    parameters = inspect.signature(JOBS[job_name]).parameters.values()
    param_types = {
        p.name: p.annotation for p in parameters if p.annotation in (int, str)
    }
    raw_args = dict(assignment.partition("=")[::2] for assignment in assignments)
    if unknown := sorted(raw_args.keys() - param_types.keys()):
        raise MissingInput(
            f"{job_name} has no parameter {unknown[0]}; it has {sorted(param_types)}"
        )
    return {name: param_types[name](value) for name, value in raw_args.items()}
