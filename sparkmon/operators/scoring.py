"""Scoring with registered linear models, entirely in Spark expressions.

A model version consists of an ``intercept`` and ``terms`` of (feature, level, weight). A term without a level
is a numeric feature's coefficient; a term with a level is added when the record has exactly that level.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Row

from sparkmon.contract import Contract, Feature
from sparkmon.functions.sql import quote_identifier, quote_identifiers, literal, struct
from sparkmon.operators.cells import add_missing_features, is_complete
from sparkmon.operators.evaluation import DECISION_THRESHOLD, evaluate
from sparkmon.operators.grouping import broadcast_if_small, extend, union_by_name
from sparkmon.operators.ordered import get_task_count
from sparkmon.session import materialize_with_count

VERSION_KEY = ["model_name", "model_version"]
VERSIONS_PER_SCAN = 500


class ModelNotFoundError(LookupError):
    """Raised when a model version is not in the registry."""


def logistic(log_odds: str) -> str:
    return f"(1 / (1 + exp(-({log_odds}))))"


def _weights(version: Row, feature: Feature) -> dict[str | None, float]:
    """Return a version's weights for one feature, keyed by level (None for a numeric feature)."""
    return {
        term.level: term.weight
        for term in version.terms
        if term.feature == feature.name
    }


def _build_score_lookup_exprs(
    versions: Sequence[Row], features: Sequence[Feature], version_index: str
) -> tuple[dict[str, str], str]:
    """Build SQL for the level index columns and for the score of the version at ``version_index``.

    Weights are embedded as constant arrays, so each level is looked up once regardless of the number of versions.
    """

    def array_literal(values: list) -> str:
        return f"from_json({literal(json.dumps(values))}, 'array<double>')"

    index_exprs = {}
    terms = [
        f"{array_literal([version.intercept for version in versions])}[{version_index}]"
    ]
    for i, feature in enumerate(features):
        version_weights = [_weights(version, feature) for version in versions]
        levels = list(
            dict.fromkeys(
                level
                for weights in version_weights
                for level in weights
                if level is not None
            )
        )
        if feature.is_numeric:
            terms.append(
                f"{array_literal([weights.get(None, 0.0) for weights in version_weights])}[{version_index}] * {feature.value()}"
            )
        elif levels:
            index_exprs[f"_level{i}"] = (
                f"int(array_position({literal(levels)}, {feature.value()}))"
            )
            weight_table = [
                weight
                for weights in version_weights
                for weight in (0.0, *(weights.get(level, 0.0) for level in levels))
            ]
            terms.append(
                f"{array_literal(weight_table)}[{version_index} * {len(levels) + 1} + _level{i}]"
            )
    return index_exprs, logistic(" + ".join(terms))


def is_version(model_name: str, model_version: str) -> str:
    return f"model_name = {literal(model_name)} AND model_version = {literal(model_version)}"


def get_version_row(versions: DataFrame, model_name: str, model_version: str) -> Row:
    """Return the registry row for a model version."""
    row = versions.filter(is_version(model_name, model_version)).first()
    if row is None:
        raise ModelNotFoundError(
            f"model {model_name!r} has no version {model_version!r}"
        )
    return row


@dataclass(frozen=True)
class LinearModel:
    """A registered version of a linear model."""

    version: Row
    features: tuple[Feature, ...]

    @classmethod
    def load(
        cls,
        versions: DataFrame,
        model_name: str,
        model_version: str,
        features: Sequence[Feature],
    ) -> LinearModel:
        return cls(
            get_version_row(versions, model_name, model_version), tuple(features)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of the positive class, which is null for rows with a missing feature."""
        index_exprs, probability = _build_score_lookup_exprs(
            [self.version], self.features, "0"
        )
        indexed_df = extend(add_missing_features(df, self.features), **index_exprs)
        return extend(
            indexed_df,
            probability=f"IF({is_complete(self.features)}, {probability}, NULL)",
        ).drop(*index_exprs)


class ModelCatalog:
    """A lookup table of model versions, for scoring rows that each specify their own version."""

    def __init__(self, versions: DataFrame, features: Sequence[Feature]):
        self.features = features
        fields = {}
        for feature in features:
            level_check = "IS NULL" if feature.is_numeric else "IS NOT NULL"
            feature_terms = f"filter(terms, term -> term.feature = {literal(feature.name)} AND term.level {level_check})"
            coef = f"coalesce(get({feature_terms}.weight, 0), 0)"
            level_weights = (
                f"map_from_arrays({feature_terms}.level, {feature_terms}.weight)"
            )
            fields[feature.name] = coef if feature.is_numeric else level_weights
        model_struct = struct({"intercept": "intercept", "weights": struct(fields)})
        models_df = versions.selectExpr(*VERSION_KEY, f"{model_struct} AS model")
        (n_terms,) = versions.selectExpr(
            "count(1) + coalesce(sum(array_size(terms)), 0)"
        ).first()
        self._models = broadcast_if_small(models_df, n_terms)

    def with_model(self, df: DataFrame) -> DataFrame:
        """Add ``model``, which is null where the row's version is not registered."""
        return df.join(self._models, VERSION_KEY, "left")

    def probability(self, feature_expr: Callable[[Feature], str]) -> str:
        """Return SQL for the score of a row's ``model`` (null if not linear). ``feature_expr`` maps a feature to SQL."""
        terms = ["model.intercept"]
        for feature in self.features:
            weights = f"model.weights.{quote_identifier(feature.name)}"
            value = feature_expr(feature)
            terms.append(
                f"{weights} * {value}"
                if feature.is_numeric
                else f"coalesce({weights}[{value}], 0)"
            )
        return logistic(" + ".join(terms))


def _repartition_by_batch(scan_df: DataFrame, n_batches: int) -> DataFrame:
    """Distribute rows round-robin into one partition per ``_batch``. Stable scan order keeps task retries deterministic."""
    batched_df = extend(
        scan_df, _batch=f"int(monotonically_increasing_id() % {n_batches})"
    )
    return batched_df.repartitionById(n_batches, "_batch")


def _score_all_versions(
    df: DataFrame,
    versions: Sequence[Row],
    features: Sequence[Feature],
    n_batches: int | None,
) -> DataFrame:
    """Score all versions in a single scan, returning one row with ``probability`` per input row and version.

    ``_version`` is a surrogate key: the index of the first occurrence of the version's key in ``versions``.
    """
    index_exprs, probability = _build_score_lookup_exprs(versions, features, "_weights")
    indexed_df = extend(df, **index_exprs)
    indexed_df = (
        _repartition_by_batch(indexed_df, n_batches) if n_batches else indexed_df
    )
    keys = [(version.model_name, version.model_version) for version in versions]
    version_indices = (
        f"CAST({literal([keys.index(key) for key in keys])} AS array<int>)"
    )
    exploded_df = indexed_df.selectExpr(
        "*", f"posexplode({version_indices}) AS (_weights, _version)"
    )
    return extend(exploded_df, probability=probability).drop("_weights", *index_exprs)


def _restore_version_keys(df: DataFrame, versions: Sequence[Row]) -> DataFrame:
    """Replace the ``_version`` index with the corresponding model name and version."""
    keys_json = json.dumps(
        [{name: version[name] for name in VERSION_KEY} for version in versions]
    )
    keys_array = f"from_json({literal(keys_json)}, 'array<struct<model_name: string, model_version: string>>')"
    return df.selectExpr(
        *(f"{keys_array}[_version].{name} AS {name}" for name in VERSION_KEY),
        "* EXCEPT (_version)",
    )


def evaluate_versions(
    df: DataFrame, versions: DataFrame, contract: Contract
) -> DataFrame:
    """Compute all metrics for each linear version on the same valid rows, processing versions in chunks.

    Each row produces one score per version and ties are rare, so rows are first repartitioned into batches
    whose scores fit in one task. Versions are identified by index until their metrics are computed.
    """
    eval_df, n_rows = materialize_with_count(
        df.select(*quote_identifiers([*contract.names, contract.target.name]))
    )

    def evaluate_chunk(chunk: Sequence[Row]) -> DataFrame:
        n_batches = get_task_count(df.sparkSession, n_rows * len(chunk))
        scored_df = _score_all_versions(eval_df, chunk, contract.features, n_batches)
        return _restore_version_keys(
            evaluate(
                scored_df,
                ["_version"],
                label=contract.target.label(),
                n_batches=n_batches,
            ),
            chunk,
        )

    chunks = batched(
        versions.select(*VERSION_KEY, "intercept", "terms").toLocalIterator(),
        VERSIONS_PER_SCAN,
    )
    return union_by_name(
        *([evaluate_chunk(chunk) for chunk in chunks] or [evaluate_chunk([])])
    )


def add_predictions(
    scored_df: DataFrame, contract: Contract, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``prediction`` (1 at or above the threshold) and the class name as ``label``."""
    prediction = f"int(probability >= {literal(float(threshold))})"
    return extend(
        scored_df, prediction=prediction, label=contract.target.class_name(prediction)
    )
