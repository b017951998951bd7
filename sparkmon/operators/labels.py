"""Resolve late, duplicate and corrected ground-truth outcomes to one label per prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkmon.contract import Target
from sparkmon.operators.grouping import summarize


def label_report_struct(target: Target) -> str:
    """Build an outcome struct whose ``max`` is the latest report, with ties going to the highest ``outcome_id``."""
    return f"named_struct('observed_at', observed_at, 'outcome_id', outcome_id, 'label', {target.label()})"


def get_latest_labels(outcomes_df: DataFrame, target: Target) -> DataFrame:
    """Return the latest label for each prediction. Outcomes matching neither class never overwrite a label."""
    latest_df = summarize(
        outcomes_df.filter(target.is_known()),
        ["prediction_id"],
        report=f"max({label_report_struct(target)})",
    )
    return latest_df.select("prediction_id", "report.*")


def with_labels(
    predictions_df: DataFrame,
    outcomes_df: DataFrame,
    target: Target,
    how: str = "inner",
) -> DataFrame:
    """Join each prediction to its latest ``label``. Use ``how='left'`` to keep unlabeled predictions."""
    return predictions_df.join(
        get_latest_labels(outcomes_df, target).selectExpr(
            "prediction_id AS id", "label"
        ),
        "id",
        how,
    )
