"""Exact binary classification metrics, computed per group.

All metrics are derived from score counts: one row per group and distinct ``score`` with its number
of ``positives`` and ``negatives``. Tied scores are therefore aggregated before the first shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparkmon.functions.sql import quote_identifiers, literal, alias_expressions
from sparkmon.operators.grouping import join_lookup, extend, summarize
from sparkmon.operators.ordered import (
    Ordering,
    group_sum,
    add_window_aggregates,
    sum_before,
    get_task_count,
)
from sparkmon.session import materialize, materialize_with_count

DECISION_THRESHOLD = 0.5
METRICS = (
    "roc_auc",
    "pr_auc",
    "accuracy",
    "precision",
    "recall",
    "f1",
    "brier",
    "log_loss",
)
CONFUSION = ("tn", "fp", "fn", "tp")

_PAIRS = "(double(sum(positives)) * sum(negatives))"


def _clip_probability(probability: str) -> str:
    return (
        f"least(greatest({probability}, {literal(2.0**-52)}), {literal(1 - 2.0**-52)})"
    )


def score_counts(
    scored: DataFrame,
    by: Sequence[str],
    score: str = "probability",
    label: str = "label",
) -> DataFrame:
    """Count positives and negatives per group and distinct score. Labels must be 0 or 1."""
    scores_df = scored.selectExpr(
        *quote_identifiers(by), f"{score} AS score", f"{label} AS _label"
    )
    return summarize(
        scores_df, [*by, "score"], positives="sum(_label)", negatives="sum(1 - _label)"
    )


def metrics_from_counts(
    counts_df: DataFrame,
    by: Sequence[str],
    n_rows: int,
    threshold: float = DECISION_THRESHOLD,
    n_tasks: int | None = None,
    **extra_aggregates: str,
) -> DataFrame:
    """Compute all metrics, plus any ``extra_aggregates``, from at most ``n_rows`` score counts.

    ROC-AUC counts ties as half. PR-AUC is average precision, a step-wise sum rather than the trapezoidal
    area that Spark ML reports. Both AUCs and the log loss are null if only one class is present. Scores
    are sorted in ``n_tasks`` tasks, which defaults to the session's number of shuffle partitions.
    """
    ranked_df = add_window_aggregates(
        counts_df,
        by,
        Ordering.of(counts_df, by, "score", n_rows=n_rows),
        n_tasks,
        positives_below=sum_before("positives"),
        negatives_below=sum_before("negatives"),
        all_positives=group_sum("positives"),
        all_negatives=group_sum("negatives"),
    )
    true_positives = "(all_positives - positives_below)"
    false_positives = "(all_negatives - negatives_below)"
    predicted_positive = f"score >= {literal(float(threshold))}"
    totals_df = summarize(
        ranked_df,
        by,
        n_rows="coalesce(sum(positives + negatives), 0)",
        tn=f"sum(IF({predicted_positive}, 0, negatives))",
        fp=f"sum(IF({predicted_positive}, negatives, 0))",
        fn=f"sum(IF({predicted_positive}, 0, positives))",
        tp=f"sum(IF({predicted_positive}, positives, 0))",
        pairs=_PAIRS,
        wins="sum(positives * (negatives_below + negatives / 2))",
        precisions=f"sum(positives * ({true_positives} / ({true_positives} + {false_positives})))",
        squared_errors="sum(positives * (1 - score) * (1 - score) + negatives * score * score)",
        surprise=f"-sum(positives * ln({_clip_probability('score')}) + negatives * ln(1 - {_clip_probability('score')}))",
        **extra_aggregates,
    )
    metric_exprs = {
        "positive_rate": "(tp + fn) / n_rows",
        "roc_auc": "try_divide(wins, pairs)",
        "pr_auc": "IF(pairs > 0, precisions / (tp + fn), NULL)",
        "accuracy": "(tp + tn) / n_rows",
        "precision": "coalesce(try_divide(tp, tp + fp), 0)",
        "recall": "coalesce(try_divide(tp, tp + fn), 0)",
        "f1": "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)",
        "brier": "squared_errors / n_rows",
        "log_loss": "IF(pairs > 0, surprise / n_rows, NULL)",
    }
    return totals_df.selectExpr(
        *quote_identifiers(by),
        "n_rows",
        *alias_expressions(metric_exprs),
        *CONFUSION,
        *extra_aggregates,
    )


def evaluate(
    scored: DataFrame,
    by: Sequence[str] = (),
    score: str = "probability",
    label: str = "label",
    threshold: float = DECISION_THRESHOLD,
    n_batches: int | None = None,
) -> DataFrame:
    """Compute ``n_rows``, ``positive_rate``, all :data:`METRICS` and the confusion matrix per group.

    If ``scored`` is much larger than the job's input, it should arrive in ``n_batches`` partitions keyed by ``_batch``.
    Ties are then pre-aggregated per batch, and the task count depends on the row count instead of the session config.
    """
    if n_batches is None:
        counts_df, n_rows = materialize_with_count(
            score_counts(scored, by, score, label)
        )
        return metrics_from_counts(counts_df, by, n_rows, threshold)
    keys = [*by, "score"]
    partial_counts_df = score_counts(scored, ["_batch", *by], score, label).repartition(
        n_batches, *quote_identifiers(keys)
    )
    counts_df = summarize(
        partial_counts_df, keys, positives="sum(positives)", negatives="sum(negatives)"
    )
    counts_df, n_rows = materialize_with_count(counts_df)
    return metrics_from_counts(
        counts_df, by, n_rows, threshold, get_task_count(scored.sparkSession, n_rows)
    )


def window_quality(
    scored: DataFrame, by: Sequence[str], label: str = "label"
) -> DataFrame:
    """Compute the mean score and metrics per window. A window with any null ``probability`` is not ``scorable``."""
    counts_df, n_rows = materialize_with_count(score_counts(scored, by, label=label))
    metrics_df = metrics_from_counts(
        counts_df,
        by,
        n_rows,
        scorable="count(score) = count(1)",
        mean_probability="sum(score * (positives + negatives)) / sum(positives + negatives)",
    )
    metric_exprs = {
        name: f"IF(scorable, {name}, NULL)" for name in ("mean_probability", *METRICS)
    }
    return metrics_df.selectExpr(
        *quote_identifiers(by), "n_rows", "scorable", *alias_expressions(metric_exprs)
    )


def binned_roc_auc(
    scored: DataFrame, by: Sequence[str], tolerance: float = 0.001
) -> DataFrame:
    """Approximate the ROC-AUC of ``probability`` against ``label`` from a histogram, to within ``tolerance``.

    Bins have equal width on the log-odds scale, so they stay narrow near 0 and 1, with at most about
    20,000 per group. Only pairs within a bin that holds different scores can be misranked, which bounds
    the error. Groups whose error bound exceeds the tolerance fall back to the exact computation.
    """
    output_columns = [
        *quote_identifiers(by),
        "tp + fn AS n_positive",
        "tn + fp AS n_negative",
        "roc_auc",
    ]
    p = _clip_probability("probability")
    binned_df = extend(scored, score=f"double(floor(256 * ln({p} / (1 - {p}))))")
    histogram_df, n_rows = materialize_with_count(
        summarize(
            binned_df,
            [*by, "score"],
            positives="sum(label)",
            negatives="sum(1 - label)",
            mixed="min(probability) < max(probability)",
        )
    )
    exceeds_tolerance = f"sum(IF(mixed, double(positives) * negatives, 0)) / 2 > {literal(tolerance)} * {_PAIRS}"
    estimates_df = metrics_from_counts(
        histogram_df, by, n_rows, too_coarse=exceeds_tolerance
    )
    estimates_df = materialize(estimates_df.selectExpr(*output_columns, "too_coarse"))
    fallback_groups_df = estimates_df.filter("too_coarse").selectExpr(
        *quote_identifiers(by), "too_coarse"
    )
    within_tolerance_df = estimates_df.filter("NOT too_coarse").drop("too_coarse")
    if fallback_groups_df.isEmpty():
        return within_tolerance_df
    return within_tolerance_df.unionByName(
        evaluate(
            join_lookup(scored, fallback_groups_df, by).filter("too_coarse"), by
        ).selectExpr(*output_columns)
    )
