"""Discover the library's jobs and load the reference SQL that defines their results independently of Spark."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGE_DIR = Path(__file__).parent
_JOB_PACKAGES = ("agent", "loaders", "plans", "streaming")


def discover_jobs() -> dict[str, Job]:
    """Find all public functions that require only ``(spark, data_dir)`` and return a DataFrame, keyed by name."""
    return {
        name: function
        for package in _JOB_PACKAGES
        for module in pkgutil.walk_packages(
            [str(_PACKAGE_DIR / package)], f"{__package__}.{package}."
        )
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and _is_job(function)
    }


def load_equivalent_sql(job: Job) -> str | None:
    """Load the DuckDB query from ``<job name>.sql`` next to the job's module, or return None if the file is missing.

    ``-- include <path>`` lines inline the file at that package-relative path, so queries can share table definitions.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _read_sql(path) if path.exists() else None


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation == DataFrame.__name__
    )


def _read_sql(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"(?m)^-- include (\S+)$",
        lambda match: _read_sql(_PACKAGE_DIR / match[1]).rstrip(),
        sql,
    )
