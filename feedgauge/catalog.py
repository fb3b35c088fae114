"""Job discovery and reference SQL lookup."""

from __future__ import annotations

import importlib.util
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedgauge import plans

Job = Callable[..., DataFrame]

_SQL_SUFFIX = "_sql"


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules in :mod:`feedgauge.plans`, keyed by name."""
    submodules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    modules = [
        importlib.import_module(module.name)
        for module in submodules
        if not module.name.endswith(_SQL_SUFFIX)
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def restatement(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of ``job`` with its default arguments, or ``None`` if there is none."""
    module_name = job.__module__ + _SQL_SUFFIX
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)
