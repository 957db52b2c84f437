"""Job registry. A job is a public function in a job package whose first parameters are `(spark, source)`."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "bateia.plans",
    "bateia.quality",
    "bateia.reports",
    "bateia.streaming",
    "bateia.models",
)


def _discover_jobs(package: str) -> Iterator[Job]:
    for module in pkgutil.iter_modules(import_module(package).__path__, f"{package}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            is_local_public = (
                function.__module__ == module.name and not name.startswith("_")
            )
            if is_local_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "source",
            ]:
                yield function


JOBS: dict[str, Job] = {
    job.__name__: job for package in JOB_PACKAGES for job in _discover_jobs(package)
}
