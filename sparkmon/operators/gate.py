"""Promotion gate that decides whether a retrained candidate can replace the production model."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from sparkmon.functions.sql import literal, present, struct
from sparkmon.operators.grouping import extend

EVIDENCE_SCHEMA = """n_drifted bigint, n_schema_failures bigint, forced boolean, fit_error string,
    validation_errors bigint, train_rows bigint, candidate_auc double, incumbent_auc double,
    candidate_p50_ms double, incumbent_p50_ms double, candidate_p95_ms double, incumbent_p95_ms double"""


@dataclass(frozen=True)
class AcceptanceCriteria:
    """Thresholds a candidate must meet. Latency is compared with the incumbent's when both are available."""

    require_clean_validation: bool = True
    min_training_rows: int = 5000
    min_candidate_roc_auc: float = 0.85
    max_latency_ratio: float = 1.5
    max_p95_latency_ms: float = 50.0
    max_allowed_degradation: float = 0.0
    min_absolute_improvement: float = 0.002


# Criterion -> (failure condition, metric expression, message template). A null condition counts as a pass.
_RULES = {
    "require_clean_validation": (
        "{limit} AND {figure} > 0",
        "validation_errors",
        "validation found %s errors",
    ),
    "min_training_rows": (
        "{figure} < {limit}",
        "coalesce(train_rows, 0)",
        "%s training rows, %s are needed",
    ),
    "min_candidate_roc_auc": (
        "{figure} < {limit}",
        "candidate_auc",
        "ROC-AUC is %.6f, %s is needed",
    ),
    "max_latency_ratio": (
        "{figure} > {limit}",
        "latency_ratio",
        "%.2f times as slow as the incumbent, %s is allowed",
    ),
    "max_p95_latency_ms": (
        "latency_ratio IS NULL AND {figure} > {limit}",
        "candidate_p95_ms",
        "p95 latency is %.3f ms, %s is allowed",
    ),
    "max_allowed_degradation": (
        "{figure} > {limit}",
        "-delta",
        "ROC-AUC falls by %.6f, %s is allowed",
    ),
    "min_absolute_improvement": (
        "-delta <= criteria.max_allowed_degradation AND {figure} < {limit}",
        "delta",
        "ROC-AUC gains %.6f, %s is needed",
    ),
}


def latency_ratio(candidate_prefix: str, incumbent_prefix: str) -> str:
    """Build the candidate/incumbent ratio of ``<prefix>p50_ms``, or of ``<prefix>p95_ms`` if a median is null or 0."""
    ratios = (
        f"nullif({candidate_prefix}{p}_ms, 0) / nullif({incumbent_prefix}{p}_ms, 0)"
        for p in ("p50", "p95")
    )
    return f"coalesce({', '.join(ratios)})"


def _failure_struct(criterion: str, reason: str) -> str:
    return struct({"criterion": literal(criterion), "reason": reason})


def apply_acceptance_criteria(
    evidence_df: DataFrame, criteria: AcceptanceCriteria = AcceptanceCriteria()
) -> DataFrame:
    """Add ``decision``, ``failed_criteria`` and ``reasons`` to rows matching :data:`EVIDENCE_SCHEMA`.

    A cycle is evaluated only if it was forced or triggered by drift or a schema failure. All criteria
    are checked, so a rejection lists every failure.
    """
    failure_exprs = []
    for name, (condition, metric, message_template) in _RULES.items():
        limit = f"criteria.{name}"
        reason = f"format_string({literal(message_template)}, {metric}, {limit})"
        failure_exprs.append(
            f"IF({condition.format(figure=metric, limit=limit)}, {_failure_struct(name, reason)}, NULL)"
        )
    fit_failure_reason = (
        "concat('the fit failed: ', coalesce(fit_error, 'it gave no ROC-AUC'))"
    )
    retraining_failure = _failure_struct("retraining_failed", fit_failure_reason)
    metrics_df = extend(
        evidence_df,
        criteria=struct(
            {name: literal(limit) for name, limit in asdict(criteria).items()}
        ),
        delta="candidate_auc - incumbent_auc",
        latency_ratio=latency_ratio("candidate_", "incumbent_"),
        trigger="CASE WHEN n_drifted > 0 OR n_schema_failures > 0 THEN 'drift' WHEN forced THEN 'forced' END",
    )
    evaluated_df = extend(
        metrics_df,
        failures=f"""CASE
            WHEN trigger IS NULL THEN array()
            WHEN fit_error IS NOT NULL OR candidate_auc IS NULL THEN array({retraining_failure})
            ELSE {present(failure_exprs)} END""",
    )
    return extend(
        evaluated_df,
        decision="IF(trigger IS NULL, 'not_triggered', IF(size(failures) > 0, 'reject', 'promote'))",
        failed_criteria="failures.criterion",
        reasons="failures.reason",
    ).drop("failures")
