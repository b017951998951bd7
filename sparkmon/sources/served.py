"""Resolve the model versions that serve calls. They are looked up per batch, so version changes need no restart."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import lru_cache, partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from sparkmon.contract import Feature
from sparkmon.operators.estimators import FittedModel
from sparkmon.operators.grouping import join_lookup, extend, summarize
from sparkmon.operators.requests import ModelAssignment
from sparkmon.operators.scoring import VERSION_KEY, ModelCatalog, is_version
from sparkmon.sources.registry import ModelRegistry, load_bundle

_LOG = logging.getLogger(__name__)
_MAX_CACHED_MODELS = 32


def _exclude_versions_expr(versions: Sequence[tuple[str, str]]) -> str:
    return (
        " AND ".join(f"NOT ({is_version(*version)})" for version in versions) or "TRUE"
    )


class ServedVersionResolver:
    """Routes calls to registered model versions. A saved model is loaded before any call is assigned to it."""

    def __init__(self, registry: ModelRegistry, features: Sequence[Feature]):
        self._registry = registry
        self._features = features
        self._load = lru_cache(_MAX_CACHED_MODELS)(
            partial(load_bundle, features=features)
        )

    def _fitted(
        self, calls_df: DataFrame
    ) -> tuple[dict[tuple[str, str], FittedModel], list[tuple[str, str]]]:
        """Load the saved models that the calls reference. Return the loaded models and the versions that failed."""
        bundles_df = (
            self._registry.versions.read()
            .filter("bundle IS NOT NULL")
            .select(*VERSION_KEY, "bundle")
        )
        models, failed_versions = {}, []
        for name, version, bundle in bundles_df.join(
            calls_df.select(*VERSION_KEY).distinct(), VERSION_KEY
        ).collect():
            try:
                models[name, version] = self._load(bundle)
            except (
                Py4JJavaError,
                PySparkException,
                ValueError,
                LookupError,
                TypeError,
            ):
                _LOG.exception("version %s of %s cannot be loaded", version, name)
                failed_versions.append((name, version))
        return models, failed_versions

    def as_named(self, calls_df: DataFrame) -> ModelAssignment:
        """Route each call to its requested version. A version that fails to load is treated as missing."""
        models, failed_versions = self._fitted(calls_df)
        available_df = self._registry.versions.read().filter(
            _exclude_versions_expr(failed_versions)
        )
        return ModelAssignment(
            calls_df, ModelCatalog(available_df, self._features), models
        )

    def in_production(self, calls_df: DataFrame) -> ModelAssignment:
        """Route each call to the version that was in production when it was received.

        If that version fails to load, record it as ``failed_version`` and fall back to the prior production version.
        """
        transitions_df = self._registry.journal.read().filter("outcome = 'applied'")
        transitions_df = transitions_df.withColumnRenamed(
            "production_version", "model_version"
        )
        n_transitions = transitions_df.count()
        excluded_versions = []

        def latest_version_expr(condition: str) -> str:
            return f"array_max(filter(history, s -> s.ended_at <= received_at AND {condition})).model_version"

        while True:
            transition_expr = f"struct(started_at, action_id, ended_at, model_version, {_exclude_versions_expr(excluded_versions)} AS loads)"
            history_df = summarize(
                transitions_df,
                ["model_name"],
                history=f"collect_list({transition_expr})",
            )
            routed_df = join_lookup(calls_df, history_df, ["model_name"], n_transitions)
            routed_df = extend(
                routed_df,
                model_version=latest_version_expr("s.loads"),
                due=latest_version_expr("TRUE"),
            )
            routed_df = extend(
                routed_df, failed_version="IF(due <=> model_version, NULL, due)"
            ).drop("history", "due")
            models, failed_versions = self._fitted(routed_df)
            if not failed_versions:
                return ModelAssignment(
                    routed_df,
                    ModelCatalog(self._registry.versions.read(), self._features),
                    models,
                )
            excluded_versions += failed_versions
