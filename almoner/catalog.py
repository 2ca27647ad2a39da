"""Entry point discovery for jobs, queries and streams."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from almoner import jobs, queries, streaming

ENTRY_PACKAGES = (jobs, queries, streaming)


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``ENTRY_PACKAGES`` that require only ``(spark, data_dir)``, keyed by name."""
    registry = {}
    for package in ENTRY_PACKAGES:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if not name.startswith("_") and _required_parameters(function) == [
                    "spark",
                    "data_dir",
                ]:
                    registry[name] = function
    return dict(sorted(registry.items()))


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
