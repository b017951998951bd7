"""Train, evaluate, save and register income classifiers."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession

from sparkmon import __version__
from sparkmon.contract import Contract
from sparkmon.income import (
    DERIVED_FEATURES,
    DEVELOPMENT_FILTER,
    HOLDOUT_FILTER,
    MODEL_NAME,
    SEED,
)
from sparkmon.operators import splitting
from sparkmon.operators.estimators import (
    PROBE_ROWS,
    BoostedTrees,
    Estimator,
    FittedModel,
    LogisticBaseline,
    fit,
    train_partitions,
)
from sparkmon.operators.evaluation import DECISION_THRESHOLD, evaluate
from sparkmon.operators.splitting import TEST, TRAIN, VALIDATION
from sparkmon.operators.validation import ValidationReport, Validator
from sparkmon.plans.datasets import (
    RECORD_KEY,
    split_respondents,
    read_valid_respondents,
)
from sparkmon.plans.ingest import ingest, read_raw_files
from sparkmon.session import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)
from sparkmon.sources.registry import (
    RUN_RECORD_SCHEMA,
    ModelRegistry,
    load_bundle,
    save_bundle,
)
from sparkmon.sources.sinks import records, write_json, write_table
from sparkmon.sources.tables import read_contract

__all__ = [
    "fit_boosted_trees",
    "fit_logistic_baseline",
    "train_and_register",
    "training_reproducibility",
]

_SUMMARY_SCHEMA = f"""dataset_version string, split_id string, seed int, selected_run string, bundle string,
    registered_version string, runs array<struct<{RUN_RECORD_SCHEMA}>>"""


@dataclass(frozen=True)
class Run:
    """A fitted model with its training metadata and evaluation metrics."""

    model: FittedModel
    record: dict

    def metric(self, split: str, name: str) -> float | None:
        return self.record["evaluations"].get(split, {}).get(name)

    def tags(self) -> dict[str, object]:
        """Return the provenance and metric tags for a registered model version."""
        provenance = {
            name: self.record[name]
            for name in ("run_id", "estimator", "dataset_version", "split_id")
        }
        provenance |= {
            "training_fingerprint": self.record["fingerprint"],
            "code_version": __version__,
        }
        return provenance | {
            f"{split}_roc_auc": self.metric(split, "roc_auc")
            for split in (VALIDATION, TEST)
        }


class TrainingData:
    """Valid rows, already materialized with a ``split`` column and uniquely identified by ``key``."""

    def __init__(
        self, splits: DataFrame, contract: Contract, key: Sequence[str], version: str
    ):
        self.splits = splits
        self.contract = contract
        self.key = key
        self.version = version
        self.manifest = splitting.manifest(splits, contract).first()

    @classmethod
    def of_respondents(
        cls, spark: SparkSession, data_dir: str, contract: Contract, seed: int
    ) -> TrainingData:
        """Build training data from the valid respondents, versioned by content hash."""
        digest = splitting.content_digest(["role", *contract.columns])
        splits, metrics = materialize_with_metrics(
            split_respondents(spark, data_dir, contract, seed), digest=digest
        )
        return cls(
            splits, contract, RECORD_KEY, f"respondents-{metrics['digest'][:12]}"
        )

    def rows(self, split: str) -> DataFrame:
        return self.splits.filter(f"split = '{split}'")

    def size(self, split: str) -> int:
        return self.manifest.sizes[split]

    @cached_property
    def validation(self) -> ValidationReport:
        """Results of all contract checks on the train split, including target leakage."""
        report = Validator(self.contract).validate(
            self.rows(TRAIN).select(*self.contract.columns)
        )
        return replace(report, table=materialize(report.table))

    def describe(self) -> dict:
        """Return dataset metadata for a run record: columns, validation statistics and split overlap."""
        features = [
            *self.contract.features,
            *(column.feature for column in DERIVED_FEATURES),
        ]
        overlap_df = splitting.overlap(
            self.splits, self.contract, "split", TRAIN, [VALIDATION, TEST]
        )
        return {
            "input_columns": self.contract.names,
            "model_features": [
                f.name
                for f in sorted(features, key=lambda feature: not feature.is_numeric)
            ],
            "validation_statistics": self.validation.table.selectExpr(
                "to_json(struct(*))"
            ).first()[0],
            "shared_records": splitting.record_overlap(self.splits, self.key)
            .first()
            .record_overlap,
            "overlap": {
                row.pop("other"): row for row in map(Row.asDict, overlap_df.collect())
            },
        }

    def train_all(
        self,
        estimators: Sequence[Estimator],
        seed: int,
        experiment: str,
        run_name: str | None = None,
    ) -> list[Run]:
        """Fit the estimators and compute dataset metadata concurrently, since fitting leaves cores idle."""
        train_tasks = (
            partial(self.train, estimator, seed, experiment, run_name)
            for estimator in estimators
        )
        dataset_metadata, *runs = run_concurrently(
            self.splits.sparkSession, self.describe, *train_tasks
        )
        return [replace(run, record=run.record | dataset_metadata) for run in runs]

    def train(
        self,
        estimator: Estimator,
        seed: int,
        experiment: str,
        run_name: str | None = None,
    ) -> Run:
        """Fit on the train split only, then evaluate on the train, validation and test splits."""
        started_at = datetime.now(UTC)
        timer_start = time.monotonic()
        model = fit(
            estimator, self.rows(TRAIN), self.contract, self.key, DERIVED_FEATURES, seed
        )
        training_seconds = round(time.monotonic() - timer_start, 6)
        scored_df = model.score(self.splits)
        metrics, fingerprint = run_concurrently(
            self.splits.sparkSession,
            lambda: evaluate(
                scored_df, ["split"], label=self.contract.target.label()
            ).collect(),
            lambda: model.fingerprint(self.rows(VALIDATION), self.key),
        )
        evaluations = {
            row.pop("split"): row | {"threshold": DECISION_THRESHOLD}
            for row in map(Row.asDict, metrics)
        }
        record = {
            "run_id": uuid.uuid4().hex,
            "experiment": experiment,
            "run_name": run_name or f"{estimator.name}-seed{seed}",
            "estimator": estimator.name,
            "status": "FINISHED",
            "start_time": started_at.isoformat(),
            "random_state": seed,
            "params": json.dumps(asdict(estimator)),
            "dataset_version": self.version,
            "split_id": self.manifest.split_id,
            **{f"{split}_rows": self.size(split) for split in splitting.SPLITS},
            "train_partitions": train_partitions(
                self.splits.sparkSession, estimator, self.size(TRAIN)
            ),
            "training_seconds": training_seconds,
            "validation_roc_auc": evaluations.get(VALIDATION, {}).get("roc_auc"),
            "evaluations": evaluations,
            "fingerprint": fingerprint,
        }
        return Run(model, record)


def _fit_and_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    estimator: Estimator,
    seed: int,
) -> DataFrame:
    contract = read_contract(spark, data_dir)
    valid_df = read_valid_respondents(spark, data_dir, contract)
    model = fit(
        estimator,
        valid_df.filter(DEVELOPMENT_FILTER),
        contract,
        RECORD_KEY,
        DERIVED_FEATURES,
        seed,
    )
    metadata = {
        "run_id": uuid.uuid4().hex,
        "estimator": estimator.name,
        "params": asdict(estimator),
        "seed": seed,
    }
    save_bundle(spark, resolve_output_folder(spark, out_dir), model, metadata)
    scored_df = model.score(valid_df.filter(HOLDOUT_FILTER))
    return scored_df.selectExpr(
        "record_id", f"{contract.target.label()} AS label", "probability"
    )


def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    trees: BoostedTrees = BoostedTrees(),
    seed: int = SEED,
) -> DataFrame:
    """Fit the primary gradient-boosted classifier on all development rows and score the test rows.

    Saves preprocessing and model together under ``bundles``.
    """
    return _fit_and_score(spark, data_dir, out_dir, trees, seed)


def fit_logistic_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    linear: LogisticBaseline = LogisticBaseline(),
) -> DataFrame:
    """Fit the logistic regression baseline used for model comparison and score the test rows.

    Saves preprocessing and model together under ``bundles``.
    """
    return _fit_and_score(spark, data_dir, out_dir, linear, SEED)


def _prepare_census_training_data(
    files_df: DataFrame, contract: Contract, folder: str, seed: int
) -> TrainingData:
    ingested_df, version_df = ingest(files_df, folder, is_valid=contract.admits_row())
    write_table(
        ingested_df.filter("NOT is_valid").drop("is_valid"), folder, "invalid_rows"
    )
    key = ["file_name", "line_no"]
    valid_df = ingested_df.filter("is_valid").drop("is_valid")
    assigned_df = splitting.assign_splits(
        valid_df, key, HOLDOUT_FILTER, seed, stratify=[contract.target.name]
    )
    splits = write_table(assigned_df, folder, "splits", partition_by=["split"])
    return TrainingData(splits, contract, key, version_df.first().dataset_id)


def train_on_census(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    seed: int = SEED,
    model_name: str = MODEL_NAME,
    register: bool = True,
    raw_dir: str | None = None,
    trees: BoostedTrees = BoostedTrees(),
    linear: LogisticBaseline | None = LogisticBaseline(),
) -> tuple[Run, list[Run]]:
    """Run the :func:`train_and_register` pipeline and return the best run and all runs."""
    data = _prepare_census_training_data(
        read_raw_files(spark, data_dir, raw_dir),
        read_contract(spark, data_dir),
        folder,
        seed,
    )
    data.validation.raise_on_errors()
    runs = data.train_all([trees, linear] if linear else [trees], seed, model_name)
    best_run = max(runs, key=lambda run: run.metric(VALIDATION, "roc_auc") or 0)

    registry = ModelRegistry(spark, f"{folder}/registry")
    registry.record_runs([run.record for run in runs])
    bundle_path = save_bundle(spark, folder, best_run.model, best_run.record)
    version = (
        registry.register(model_name, bundle_path, best_run.tags())
        if register
        else None
    )
    if register and registry.resolve(model_name) is None:
        registry.promote(model_name, version)

    summary = {
        "dataset_version": data.version,
        "split_id": data.manifest.split_id,
        "seed": seed,
        "selected_run": best_run.record["run_name"],
        "bundle": bundle_path,
        "registered_version": version,
        "runs": [run.record for run in runs],
    }
    write_json(records(spark, [summary], _SUMMARY_SCHEMA), folder, "training_summary")
    return best_run, runs


def train_and_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = SEED,
    baseline: bool = True,
    register: bool = True,
    model_name: str = MODEL_NAME,
    raw_dir: str | None = None,
    trees: BoostedTrees = BoostedTrees(),
    linear: LogisticBaseline = LogisticBaseline(),
) -> DataFrame:
    """Train and register a model from raw files: ingest, split, validate, fit, evaluate and select.

    The model with the higher validation ROC-AUC is saved and registered; ties go to boosted trees. It
    is promoted to production only if no production version exists. Writes a ``training_summary``.
    """
    folder = resolve_output_folder(spark, out_dir)
    baseline_estimator = linear if baseline else None
    best_run, runs = train_on_census(
        spark,
        data_dir,
        folder,
        seed,
        model_name,
        register,
        raw_dir,
        trees,
        baseline_estimator,
    )
    rows = [
        {
            "estimator": run.record["estimator"],
            "split": split,
            "selected": run is best_run,
        }
        | metrics
        for run in runs
        for split, metrics in run.record["evaluations"].items()
    ]
    schema = """estimator string, split string, n_rows bigint, positive_rate double, roc_auc double,
        accuracy double, selected boolean"""
    return records(spark, rows, schema)


def training_reproducibility(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = SEED,
    trees: BoostedTrees = BoostedTrees(),
) -> DataFrame:
    """Check whether repeating the split and fit, or reloading the saved model, reproduces the first run's scores.

    A deliberately underfit model serves as a negative control: its fingerprint must differ.
    """
    folder = resolve_output_folder(spark, out_dir)
    contract = read_contract(spark, data_dir)

    def split_and_train(
        variant: str, estimator: BoostedTrees
    ) -> tuple[TrainingData, Run]:
        data = TrainingData.of_respondents(spark, data_dir, contract, seed)
        return data, data.train(estimator, seed, "reproducibility", variant)

    variants = {
        "first": trees,
        "repeat": trees,
        "other_settings": replace(trees, learning_rate=0.01, max_depth=1),
    }
    results = run_concurrently(
        spark, *(partial(split_and_train, *variant) for variant in variants.items())
    )
    ModelRegistry(spark, f"{folder}/registry").record_runs(
        [run.record for _, run in results]
    )

    first_data, first_run = results[0]
    reloaded_model = load_bundle(
        save_bundle(spark, folder, first_run.model, first_run.record), contract.features
    )
    fingerprints = [
        (run.record["run_name"], data, run.record["fingerprint"])
        for data, run in results
    ]
    fingerprints.append(
        (
            "reloaded",
            first_data,
            reloaded_model.fingerprint(first_data.rows(VALIDATION), RECORD_KEY),
        )
    )
    rows = [
        {
            "variant": variant,
            "train_rows": data.size(TRAIN),
            "probe_rows": min(data.size(VALIDATION), PROBE_ROWS),
            "fingerprint": fingerprint,
            "matches_first": fingerprint == first_run.record["fingerprint"],
        }
        for variant, data, fingerprint in fingerprints
    ]
    schema = "variant string, train_rows bigint, probe_rows bigint, fingerprint string, matches_first boolean"
    return records(spark, rows, schema)
