"""Job discovery. A job is any function in the job packages whose name starts with ``run_``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable

JOB_PREFIX = "run_"
PACKAGES = tuple(
    f"almoner.{name}"
    for name in ("changes", "learning", "plans", "quality", "sources", "streaming")
)


def find_jobs(packages: Iterable[str] = PACKAGES) -> dict[str, Callable]:
    """Return jobs by name, in module order. Each takes a SparkSession and a data directory, then its own options."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    name.startswith(JOB_PREFIX)
                    and inspect.isfunction(member)
                    and member.__module__ == module_info.name
                ):
                    jobs[name.removeprefix(JOB_PREFIX)] = member
    return jobs
