"""Persistent monitoring tables. Writes are idempotent and safe to retry after a partial failure."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparkmon.contract import Target
from sparkmon.functions.clock import utc_date
from sparkmon.operators.grouping import (
    broadcast_if_small,
    extend,
    union_by_name,
    summarize,
)
from sparkmon.operators.labels import get_latest_labels
from sparkmon.operators.ordered import Ordering, add_window_aggregates, sum_before
from sparkmon.operators.requests import RequestHandler
from sparkmon.session import (
    run_concurrently,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from sparkmon.sources.increments import (
    AppendTable,
    IdRangePartitioning,
    KeyedTable,
    get_schema_ddl,
)
from sparkmon.sources.tables import SCHEMAS, read_table

_DRIFT_REPORT_SCHEMA = """reference_rows bigint, current_rows bigint, n_features bigint, n_drifted bigint,
    n_schema_failures bigint, drifted_features array<string>, max_psi double, mean_psi double, drift_detected boolean,
    thresholds string, report string"""

# Maps each log to its table name in the store.
_LOG_TABLES = {"predictions": "predictions", "service_events": "events"}

# A prediction id is its increment id followed by this many bits for its position within the increment.
_POSITION_BITS = 40


def unseen(incoming_df: DataFrame, table: AppendTable, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not yet in the table, which must be unique on and partitioned by that key.

    Duplicates are found using only the key column. The full rows are not shuffled unless there are many duplicates.
    """
    existing_keys_df = table.around(incoming_df).select(key)
    if table.next_number() == 0:
        return incoming_df
    duplicates_df, n_duplicates = materialize_with_count(
        existing_keys_df.join(incoming_df.select(key).distinct(), key, "left_semi")
    )
    return (
        incoming_df.join(
            broadcast_if_small(duplicates_df, n_duplicates), key, "left_anti"
        )
        if n_duplicates
        else incoming_df
    )


class MonitoringStore:
    """Append-only tables of predictions and service events, plus the current drift reports."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = {
            name: AppendTable(
                spark,
                f"{folder}/{name}",
                f"{SCHEMAS[log_name]}, day date",
                IdRangePartitioning("id"),
                ["day"],
            )
            for log_name, name in _LOG_TABLES.items()
        } | {
            name: KeyedTable(
                spark,
                f"{folder}/{name}",
                f"{key} {key_type}, {_DRIFT_REPORT_SCHEMA}",
                [key],
            )
            for name, key, key_type in (
                ("drift_reports", "day", "date"),
                ("model_drift_reports", "model_name", "string"),
            )
        }

    def _table(self, name: str) -> AppendTable:
        if name not in self._tables:
            raise ValueError(
                f"the store has no table {name!r}; it has {list(self._tables)}"
            )
        return self._tables[name]

    def _log(self, name: str, df: DataFrame) -> None:
        table = self._table(name)
        table.append(extend(unseen(df, table, "id"), day=utc_date("ts")))

    def log_predictions(self, predictions_df: DataFrame) -> None:
        """Append the predictions whose ``id`` is new. Late-arriving rows go to the day partition of their ``ts``."""
        self._log("predictions", predictions_df)

    def log_events(self, events_df: DataFrame) -> None:
        """Append the service events whose ``id`` is new."""
        self._log("events", events_df)

    def log_drift_reports(
        self, reports_df: DataFrame, name: str = "drift_reports"
    ) -> None:
        """Upsert new or changed drift reports, keeping one current report per day or model."""
        self._table(name).upsert_changed(reports_df)

    def read(self, name: str) -> DataFrame:
        return self._table(name).read()

    def count(self, name: str) -> int:
        return self.read(name).count()

    def inventory(self) -> DataFrame:
        """Return the row count, distinct request count and id range per log table and day."""
        return summarize(
            union_by_name(
                *(
                    extend(self.read(name), store_table=f"'{name}'")
                    for name in _LOG_TABLES.values()
                )
            ),
            ["store_table", "day"],
            n_rows="count(1)",
            n_requests="count(DISTINCT request_id)",
            min_id="min(id)",
            max_id="max(id)",
        )


def read_log(
    spark: SparkSession, data_dir: str, name: str, store_dir: str | None = None
) -> DataFrame:
    """Read 'predictions' or 'service_events' from the store at ``store_dir`` if given, otherwise from ``data_dir``."""
    if store_dir:
        return MonitoringStore(spark, store_dir).read(_LOG_TABLES[name]).drop("day")
    return read_table(spark, data_dir, name)


class LabelledPredictions:
    """One row per prediction with its latest ground-truth label, plus a quarantine table for unusable outcomes.

    An outcome that arrives before its prediction is quarantined and retried on every merge.
    """

    def __init__(self, spark: SparkSession, folder: str, target: Target):
        self.target = target
        self.labels = KeyedTable(
            spark,
            f"{folder}/labelled_predictions",
            """prediction_id bigint, model_name string, model_version string, probability double, label int,
            outcome_id bigint, observed_at timestamp""",
            ["prediction_id"],
            IdRangePartitioning("prediction_id"),
        )
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/outcome_quarantine",
            f"{SCHEMAS['outcomes']}, reason string",
            ["outcome_id"],
            IdRangePartitioning("outcome_id"),
            present="reason IS NOT NULL",
        )

    def merge(self, outcomes_df: DataFrame, predictions_df: DataFrame) -> None:
        """Merge one batch of outcomes, writing only new or changed rows."""
        pending_df = self.quarantine.read().filter("reason = 'no_prediction'")
        pending_df = (
            materialize(pending_df) if self.quarantine.next_number() else pending_df
        )
        incoming_df = union_by_name(
            extend(outcomes_df, waited="FALSE"), extend(pending_df, waited="TRUE")
        )
        latest_labels_df, metrics = materialize_with_metrics(
            get_latest_labels(incoming_df, self.target),
            n="count(*)",
            low="coalesce(min(prediction_id), 0)",
            high="coalesce(max(prediction_id), 0)",
        )
        scored_df = extend(
            predictions_df.filter(f"id BETWEEN {metrics['low']} AND {metrics['high']}"),
            prediction_id="id",
        )
        matched_df = scored_df.join(
            broadcast_if_small(latest_labels_df, metrics["n"]), "prediction_id"
        )
        matched_df, n_matched = materialize_with_count(
            matched_df.select(*self.labels.columns)
        )
        recency_expr = "struct(observed_at, outcome_id)"
        existing_df = self.labels.lookup(matched_df).selectExpr(
            "prediction_id", f"{recency_expr} AS held"
        )
        self.labels.upsert(
            matched_df.join(existing_df, "prediction_id", "left").filter(
                f"held IS NULL OR {recency_expr} > held"
            )
        )
        self._update_quarantine(
            incoming_df,
            broadcast_if_small(matched_df.select("prediction_id"), n_matched),
        )

    def _update_quarantine(
        self, incoming_df: DataFrame, matched_ids_df: DataFrame
    ) -> None:
        """Quarantine new unusable outcomes, and release pending (``waited``) ones that now match a prediction."""
        validated_df = extend(
            incoming_df.join(
                extend(matched_ids_df, found="TRUE"), "prediction_id", "left"
            ),
            reason=f"IF({self.target.is_known()}, IF(found, NULL, 'no_prediction'), 'unusable_label')",
        )
        updates_df = validated_df.filter(
            "IF(waited, found, reason IS NOT NULL)"
        ).select(*self.quarantine.columns)
        self.quarantine.upsert_changed(materialize(updates_df).distinct())


class ServingLog:
    """Scoring results, stored as a write-ahead log of all ``calls`` plus the selected ``outputs``.

    The outputs are any of 'predictions', 'accepted', 'quarantine' and 'events'. Each batch is scored and committed
    to the call log, once per call id, and every output is derived from that increment. A call therefore never stays
    partially logged: outputs missed after a failure are backfilled on the next batch, without rescoring.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        handler: RequestHandler,
        outputs: Sequence[str],
    ):
        self.handler = handler
        self.calls = AppendTable(
            spark, f"{folder}/calls", handler.schema(), IdRangePartitioning("call_id")
        )
        views: dict[str, Callable[[DataFrame], DataFrame]] = {
            "predictions": handler.predictions,
            "accepted": handler.accepted,
            "quarantine": handler.rejected,
            "events": handler.events,
        }
        self._views = {name: views[name] for name in outputs}
        empty_df = self.calls.read(before=0)
        self.tables = {
            name: AppendTable(spark, f"{folder}/{name}", get_schema_ddl(view(empty_df)))
            for name, view in self._views.items()
        }

    def log(self, calls_df: DataFrame) -> None:
        """Handle and log the calls whose id is new."""
        self.calls.append(self.handler.handle(unseen(calls_df, self.calls, "call_id")))
        run_concurrently(
            self.calls.spark, *(partial(self._catch_up, name) for name in self.tables)
        )

    def _catch_up(self, name: str) -> None:
        for increment_id in range(
            self.tables[name].next_number(), self.calls.next_number()
        ):
            self._copy(self.calls.increment(increment_id), name, increment_id)

    def _copy(self, handled_df: DataFrame, name: str, increment_id: int) -> None:
        self.tables[name].append(self._views[name](handled_df), increment_id)


class MonitoredServingLog(ServingLog):
    """A serving log that writes its predictions and events to the monitoring store in the same folder.

    Prediction ids are derived from the call log, so they are stable and increase in arrival order. Events use
    their call id. The quarantine table is committed last, so it acts as the store's high-water mark.
    """

    def __init__(self, spark: SparkSession, folder: str, handler: RequestHandler):
        super().__init__(spark, folder, handler, ["quarantine"])
        self.store = MonitoringStore(spark, folder)

    def _copy(self, handled_df: DataFrame, name: str, increment_id: int) -> None:
        counts_df = self.handler.accepted(handled_df).select("call_id", "n_records")
        offsets_df = add_window_aggregates(
            counts_df,
            [],
            Ordering.of(counts_df, [], "call_id"),
            start=sum_before("n_records"),
        )
        predictions_df = extend(
            self.handler.predictions(handled_df).join(offsets_df, "call_id"),
            id=f"{increment_id << _POSITION_BITS}L + start + record_index",
            latency_ms="double(NULL)",
        )
        run_concurrently(
            handled_df.sparkSession,
            partial(self.store.log_predictions, predictions_df),
            partial(
                self.store.log_events,
                self.handler.events(handled_df).withColumnRenamed("call_id", "id"),
            ),
        )
        super()._copy(handled_df, name, increment_id)
