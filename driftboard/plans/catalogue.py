"""Discovery of predefined queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from driftboard.plans import (
    disruptions,
    ingestion,
    live,
    models,
    monitoring,
    network,
    profiling,
    reliability,
    silver,
    warehouse,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    ingestion,
    silver,
    reliability,
    disruptions,
    network,
    profiling,
    warehouse,
    monitoring,
    live,
    models,
)


def discover_plans(module: ModuleType) -> dict[str, Plan]:
    """Return the public functions defined in a plan module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in discover_plans(module).items()
    }
