"""Catalog of available jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_MODULES = (
    "plans.ingest",
    "plans.validation",
    "plans.datasets",
    "plans.features",
    "plans.training",
    "plans.retraining",
    "plans.registry",
    "plans.serving",
    "plans.evaluation",
    "plans.drift",
    "plans.experiments",
    "plans.monitoring",
    "plans.traffic",
    "plans.studies",
    "plans.lifecycle",
    "streaming.serving",
    "streaming.summaries",
    "streaming.quality",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions that the job modules export in ``__all__``, keyed by name."""
    modules = [import_module(f"sparkmon.{name}") for name in JOB_MODULES]
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }
