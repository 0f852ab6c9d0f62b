"""Predefined jobs that run on a directory of input tables.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output also take
`out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    jobs = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        if not module.ispkg:
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in members:
                if function.__module__ == module.name and not name.startswith("_"):
                    jobs[name] = function
    return jobs
