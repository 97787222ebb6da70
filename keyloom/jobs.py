"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from keyloom.plans import (
    auditing,
    building,
    cleansing,
    designing,
    inspecting,
    learning,
    loading,
    maintaining,
    normalizing,
    profiling,
    updating,
)
from keyloom.streaming import replay

# Listed in typical workflow order.
_MODULES = (
    loading,
    inspecting,
    auditing,
    profiling,
    designing,
    building,
    normalizing,
    cleansing,
    learning,
    updating,
    maintaining,
    replay,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
