"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from newsloom.plans import (
    categories,
    feeds,
    loading,
    mart,
    models,
    news,
    sources,
    steps,
    streams,
)

PLAN_MODULES = (loading, mart, feeds, news, categories, sources, streams, models, steps)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
