"""Job discovery by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ratehouse.plans import (
    bronze,
    history,
    loads,
    market,
    models,
    polling,
    quality,
    silver,
    steps,
    streams,
)

Job = Callable[..., DataFrame]

_MODULES = (
    polling,
    bronze,
    silver,
    loads,
    history,
    quality,
    market,
    models,
    streams,
    steps,
)


def all_jobs() -> dict[str, Job]:
    """Return the job modules' public functions annotated to return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }
