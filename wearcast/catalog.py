"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from wearcast.plans import (
    evaluation,
    exploration,
    full_run,
    ingestion,
    monitoring,
    preparation,
    release,
    scoring,
    selection,
    training,
)
from wearcast.streaming import readings, requests

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingestion,
    exploration,
    preparation,
    training,
    selection,
    release,
    evaluation,
    scoring,
    monitoring,
    full_run,
    readings,
    requests,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return public functions defined in ``module`` that require only ``spark`` and ``data_dir``."""

    def is_job(name: str, member: object) -> bool:
        if name.startswith("_") or not inspect.isfunction(member):
            return False
        parameters = inspect.signature(member).parameters.values()
        required = [p.name for p in parameters if p.default is p.empty]
        return member.__module__ == module.__name__ and required == [
            "spark",
            "data_dir",
        ]

    return {
        name: member for name, member in vars(module).items() if is_job(name, member)
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
