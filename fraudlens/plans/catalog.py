"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fraudlens.plans import (
    audits,
    dimensions,
    estimates,
    ingestion,
    investigations,
    learning,
    monitoring,
    reports,
    scores,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    dimensions,
    monitoring,
    reports,
    scores,
    streams,
    audits,
    investigations,
    estimates,
    learning,
)


def discover_plans() -> dict[str, Plan]:
    """Return the plan modules' public functions whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
