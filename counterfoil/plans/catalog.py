"""Discover jobs by name and load their equivalent SQL."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from counterfoil import plans

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in subpackage order."""
    packages = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    ]
    modules = [
        import_module(f"{plans.__name__}.{package}.jobs") for package in packages
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_equivalent_sql(job: Job) -> str | None:
    """Return DuckDB SQL that reproduces the job's default result from views of the extract, or None if absent.

    Each `${name}` placeholder is replaced with the common table expressions in `shared_sql/name.sql`.
    """
    sql_path = Path(inspect.getmodule(job).__file__).with_name(f"{job.__name__}.sql")
    if not sql_path.is_file():
        return None
    shared_dir = resources.files(plans) / "shared_sql"
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: (shared_dir / f"{match[1]}.sql").read_text(),
        sql_path.read_text(),
    )
