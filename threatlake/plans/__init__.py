"""Ready-to-run jobs. Each takes a SparkSession and a data directory of Parquet tables, and returns a DataFrame.

No job writes rows to the data directory by default. Jobs that write take a `work_dir`, which defaults to a new
directory under `spark.checkpoint.dir`. Rerunning a job with the same `work_dir` resumes from its existing state.

The `*_sql` modules compute the same results in DuckDB SQL, as an independent reference for the tests.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

AREAS = (
    "collection",
    "ingestion",
    "maintenance",
    "rules",
    "warehouse",
    "monitoring",
    "vulnerabilities",
    "domains",
    "streams",
    "learning",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return discover_jobs(*(import_module(f"{__name__}.{area}") for area in AREAS))


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
