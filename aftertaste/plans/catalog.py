"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from aftertaste.plans import (
    analysis,
    deliveries,
    estimates,
    lexicon,
    predictions,
    ratings,
    restaurants,
    sentiment,
    streams,
    topics,
    words,
)

Job = Callable[..., DataFrame]

_MODULES = (
    analysis,
    restaurants,
    topics,
    ratings,
    words,
    lexicon,
    sentiment,
    predictions,
    deliveries,
    streams,
    estimates,
)


def jobs() -> dict[str, Job]:
    """Return the functions in the job modules that take ``(spark, data_dir)``, keyed by name."""
    return discover_jobs(*_MODULES)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and parameters(member)[:2] == ["spark", "data_dir"]
    }


def parameters(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return (inspect.getdoc(job) or "").partition("\n")[0]
