"""Registry of the jobs that run on a directory of source tables, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from fareweather import plans, streaming

Job = Callable[..., DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Discover public ``plans`` and ``streaming`` functions taking ``(spark, data_dir, ...)``."""
    registry = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                    registry[name] = function
    return registry


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]
