"""Registry of jobs by name. A job is a function that takes a SparkSession and an input directory."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tonevol.plans import (
    build,
    explore,
    feeds,
    incremental,
    market_risk,
    prediction,
    quality,
    sentiment,
    study,
    tone_effects,
)
from tonevol.streaming import jobs as streams

Job = Callable[..., DataFrame]

_MODULES = (
    feeds,
    sentiment,
    build,
    quality,
    explore,
    market_risk,
    tone_effects,
    prediction,
    study,
    incremental,
    streams,
)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {
    name: job for module in _MODULES for name, job in _discover_jobs(module).items()
}
