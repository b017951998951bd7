"""Streaming drift and accuracy monitoring. Late-arriving rows are never dropped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparkmon.functions.clock import DAY, HOUR, period_index, utc_date
from sparkmon.income import DEVELOPMENT_FILTER, INCOME, INCOME_CONTRACT
from sparkmon.operators import drift
from sparkmon.operators.baseline import Baseline
from sparkmon.operators.cells import value_counts
from sparkmon.operators.comparison import Comparison
from sparkmon.operators.drift import DriftThresholds
from sparkmon.operators.grouping import extend, union_by_name, summarize
from sparkmon.operators.labels import label_report_struct
from sparkmon.session import (
    run_concurrently,
    materialize,
    materialize_with_count,
    resolve_output_folder,
)
from sparkmon.sources.fitted import load_or_fit_baseline
from sparkmon.sources.increments import AppendTable, IdRangePartitioning, KeyedTable
from sparkmon.sources.tables import read_table
from sparkmon.streaming.job import WINDOW_PARTITION, TriggerConfig

__all__ = ["stream_drift_watch", "stream_label_confusion"]

# Maps each confusion matrix cell to its (predicted class, true label).
_CONFUSION_CELLS = {"tn": (0, 0), "fp": (1, 0), "fn": (0, 1), "tp": (1, 1)}


def stream_drift_watch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window_seconds: int = 6 * HOUR,
    thresholds: DriftThresholds = DriftThresholds(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``window_drift``: the PSI per feature and window against the development data.

    Each batch is aggregated to counts per bin and level. When a window receives more rows, its drift is
    recomputed from the stored counts without rescanning raw rows. The baseline is persisted on the first
    run and stays fixed afterwards.
    """
    folder = resolve_output_folder(spark, out_dir)
    reference = read_table(spark, data_dir, "respondents").filter(DEVELOPMENT_FILTER)
    fit_baseline = partial(
        Baseline.fit, reference, INCOME_CONTRACT.features, n_bins=thresholds.n_bins
    )
    baseline = load_or_fit_baseline(
        spark, f"{folder}/baseline", INCOME_CONTRACT.features, fit_baseline
    )
    counts_schema = (
        "period bigint, feature string, value double, level string, n bigint"
    )
    counts_table = AppendTable(
        spark,
        f"{folder}/window_cells",
        counts_schema,
        f"period * {window_seconds} DIV {DAY}",
    )
    drift_schema = "window_start timestamp, feature string, current_n bigint, n_null bigint, psi double, severity string"
    drift_table = KeyedTable(
        spark,
        f"{folder}/window_drift",
        drift_schema,
        ["window_start", "feature"],
        WINDOW_PARTITION,
    )

    def update_drift(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.append(
            baseline.coarsen(
                value_counts(batch_df, INCOME_CONTRACT.features, ["period"])
            ),
            batch_id,
        )
        periods = counts_table.increment(batch_id).select("period").distinct()
        affected_counts = counts_table.around(periods).join(
            periods, "period", "left_semi"
        )
        counts = materialize_with_count(
            summarize(
                affected_counts, ["period", "feature", "value", "level"], n="sum(n)"
            )
        )
        drift_metrics = drift.stability(
            Comparison(baseline, *counts, ["period"]), thresholds
        )
        drift_table.upsert(
            extend(
                drift_metrics,
                window_start=f"timestamp_seconds(period * {window_seconds})",
            ),
            batch_id,
        )

    predictions = pace.read(spark, data_dir, "predictions")
    predictions = predictions.selectExpr(
        f"{period_index('ts', window_seconds)} AS period", *INCOME_CONTRACT.names
    )
    pace.run(predictions, folder, "window_drift", update_drift)
    return drift_table.read()


def _compute_confusion_deltas(facts: DataFrame) -> DataFrame:
    """Compute count deltas per model and day: each prediction's current contribution minus its previous one."""
    signed = facts.selectExpr(
        "stack(2, 1, scored, report, -1, scored_before, report_before) AS (sign, scored, report)"
    )
    return summarize(
        signed.filter("scored IS NOT NULL").select("sign", "scored.*", "report.label"),
        ["model_name", "day"],
        n_predictions="sum(sign)",
        n_labelled="sum(IF(label IS NULL, 0, sign))",
        **{
            cell: f"sum(IF(prediction = {predicted} AND label = {actual}, sign, 0))"
            for cell, (predicted, actual) in _CONFUSION_CELLS.items()
        },
    )


def stream_label_confusion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``confusion``: a confusion matrix per model and day from the prediction and label streams.

    Labels arrive weeks late, out of order, and may be corrected, which a watermarked stream-stream join
    cannot handle. Instead, each prediction's state is stored in a table, and each batch retracts the
    previous contribution of its predictions from the counts before adding the updated one.
    """
    folder = resolve_output_folder(spark, out_dir)
    facts_table = KeyedTable(
        spark,
        f"{folder}/prediction_facts",
        """id bigint, scored struct<model_name: string, day: date, prediction: int>,
        report struct<observed_at: timestamp, outcome_id: bigint, label: int>""",
        ["id"],
        IdRangePartitioning("id"),
    )
    confusion_table = KeyedTable(
        spark,
        f"{folder}/confusion",
        """model_name string, day date, n_predictions bigint, n_labelled bigint, tn bigint, fp bigint, fn bigint,
        tp bigint, accuracy double""",
        ["model_name", "day"],
        "unix_date(day) DIV 7",
    )

    def update_confusion(batch_df: DataFrame, batch_id: int) -> None:
        previous_facts = extend(
            facts_table.lookup(batch_df, before=batch_id),
            scored_before="scored",
            report_before="report",
        )
        merge_exprs = {
            name: f"max({name})" for name in previous_facts.columns if name != "id"
        }
        facts = materialize(
            summarize(union_by_name(batch_df, previous_facts), ["id"], **merge_exprs)
        )
        totals = confusion_table.added_to(_compute_confusion_deltas(facts), batch_id)
        run_concurrently(
            spark,
            lambda: facts_table.upsert(facts, batch_id),
            lambda: confusion_table.upsert(
                extend(totals, accuracy="try_divide(tn + tp, n_labelled)"), batch_id
            ),
        )

    scored_expr = f"named_struct('model_name', model_name, 'day', {utc_date('ts')}, 'prediction', prediction) AS scored"
    predictions = pace.read(spark, data_dir, "predictions").selectExpr(
        "id", scored_expr
    )
    outcomes = pace.read(spark, data_dir, "outcomes").filter(INCOME.is_known())
    label_reports = outcomes.selectExpr(
        "prediction_id AS id", f"{label_report_struct(INCOME)} AS report"
    )
    pace.run(
        union_by_name(predictions, label_reports), folder, "confusion", update_confusion
    )
    return confusion_table.read()
